"""Frequency-ordered category indexing backed by lookup tables of any size."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
)

from featureloom.functions.text import to_category_string
from featureloom.operators.ordering import with_running_totals
from featureloom.operators.profile import unpivot_categories, count_categories
from featureloom.workspace import materialize

MAX_BROADCAST_ENTRIES = 2_000_000
# Longer categories are never broadcast, so the entry limit also bounds the size in bytes.
MAX_HEAD_BYTES = 32


def build_frequency_index(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Index each feature's categories from 0 by descending frequency, then lexicographically.

    Returns `feature`, `category`, `n_rows` and `category_index`. Unlike `StringIndexer`, it never
    holds a dictionary in one process.
    """
    counts_df = count_categories(df, features)
    ranked_df = with_running_totals(
        counts_df, [desc("n_rows"), "category"], by=["feature"]
    )
    return ranked_df.select(
        *counts_df.columns, (col("place") - 1).alias("category_index")
    )


def apply_index(
    df: DataFrame,
    lookup_df: DataFrame,
    output_cols: Mapping[str, str],
    key: Sequence[str],
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Write each feature's index to its output column; an unseen value gets the next free index.

    `lookup_df` is the materialized output of `build_frequency_index`. Rows with the same `key`
    must be exact duplicates.

    Each feature's most frequent categories (the head) are broadcast, up to `broadcast_entries` in
    total. This resolves most values, including those that were frequent in training. Only
    unmatched values are shuffled, as narrow rows, to join the rest of the lookup table (the tail),
    so the wide table is shuffled at most once.
    """
    is_long = octet_length("category") > MAX_HEAD_BYTES
    feature_stats = (
        lookup_df.groupBy("feature").agg(count("*"), bool_or(is_long)).collect()
    )
    cardinalities = {name: size for name, size, _ in feature_stats}
    head_size = _max_entries_per_dictionary(cardinalities.values(), broadcast_entries)
    features_with_tail = {
        name for name, size, has_long in feature_stats if has_long or size > head_size
    }

    indexed_df, head_df = df, lookup_df
    if large_features := [name for name in output_cols if name in features_with_tail]:
        in_tail = is_long | (col("category_index") >= head_size)
        head_df = materialize(lookup_df.filter(~in_tail), "head")
        tail_df = lookup_df.filter(in_tail)
        indexed_df = df.join(
            _lookup_tail_indexes(df, head_df, tail_df, large_features, key),
            list(key),
            "left",
        )

    index_exprs = {}
    for name, output_col in output_cols.items():
        entries_df = head_df.filter(col("feature") == name).selectExpr(
            f"category AS `_text_{name}`", f"category_index AS `_head_{name}`"
        )
        join_condition = to_category_string(name) == col(f"_text_{name}")
        indexed_df = indexed_df.join(broadcast(entries_df), join_condition, "left")
        index_cols = (
            [f"_head_{name}", f"_tail_{name}"]
            if name in large_features
            else [f"_head_{name}"]
        )
        index_exprs[output_col] = coalesce(*index_cols, lit(cardinalities.get(name, 0)))
    return indexed_df.withColumns(index_exprs).select(
        *dict.fromkeys([*df.columns, *index_exprs])
    )


def _max_entries_per_dictionary(sizes: Collection[int], budget: int) -> int:
    """Return the largest per-dictionary entry limit within budget, reallocating unused capacity."""
    for index, size in enumerate(sorted(sizes)):
        quota = budget // (len(sizes) - index)
        if size > quota:
            return quota
        budget -= size
    return max(sizes, default=0)


def _lookup_tail_indexes(
    df: DataFrame,
    head_df: DataFrame,
    tail_df: DataFrame,
    features: Sequence[str],
    key: Sequence[str],
) -> DataFrame:
    """Look up each key's indexes for categories that are not in the broadcast head."""
    join_keys = ["feature", "category"]
    head_keys_df = head_df.filter(col("feature").isin(*features)).select(join_keys)
    return (
        unpivot_categories(df, features, key)
        .join(broadcast(head_keys_df), join_keys, "left_anti")
        .join(tail_df, join_keys)
        .groupBy(*key)
        .pivot("feature", features)
        .max("category_index")
        .withColumnsRenamed({name: f"_tail_{name}" for name in features})
    )
