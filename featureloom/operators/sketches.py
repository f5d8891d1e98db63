"""Approximate statistics for many columns in one scan, shuffling only fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hll_sketch_estimate, hll_union, inline

from featureloom.operators.ordering import RankedColumn
from featureloom.operators.sizing import create_literal_df

# 2^14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _sketch_features(
    df: DataFrame, features: Sequence[str], agg_template: str
) -> DataFrame:
    """Return `n_rows`, `n_present` and `sketch` per feature.

    `agg_template` is the SQL aggregate that builds the sketch, with a `{column}` placeholder.
    """
    summaries = [
        f"struct('{name}' AS feature, count(*) AS n_rows, count(`{name}`) AS n_present, "
        f"{agg_template.format(column=f'`{name}`')} AS sketch)"
        for name in features
    ]
    summary_df = df.selectExpr(f"array({', '.join(summaries)}) AS summaries")
    return summary_df.select(inline("summaries"))


def approximate_distinct(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count non-null values per feature: exact `n_present` and approximate `n_distinct`."""
    hashed = "nvl2({column}, xxhash64({column}), NULL)"
    sketches = _sketch_features(
        df, features, f"hll_sketch_agg({hashed}, {DISTINCT_SKETCH_BITS})"
    )
    # A merged sketch is estimated from its registers alone, making it independent of row order.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return sketches.select("feature", "n_present", estimate.alias("n_distinct"))


def approximate_splits(
    df: DataFrame, features: Sequence[str], n_buckets: int
) -> DataFrame:
    """Estimate equal-frequency bucket boundaries for each integer feature.

    Returns a `split_value` per feature and 1-based `split_no`. The sketch uses doubles, so splits
    too large for double precision fall back to an exact computation.
    """
    split_nos = range(1, n_buckets)
    fractions = ", ".join(str(split_no / n_buckets) for split_no in split_nos)
    quantile_sql = (
        f"percentile_approx({{column}}, array({fractions}), {QUANTILE_ACCURACY})"
    )
    splits = []
    for feature, _, n_present, values in _sketch_features(
        df, features, quantile_sql
    ).collect():
        if values and max(map(abs, values)) >= 2**53:
            ranks = [split_no * n_present // n_buckets for split_no in split_nos]
            exact_values = RankedColumn(df.dropna(subset=feature), feature).values_at(
                set(ranks)
            )
            values = [exact_values[rank] for rank in ranks]
        splits += [(feature, n, n_present, values and values[n - 1]) for n in split_nos]
    schema = "feature string, split_no int, n_present long, split_value long"
    return create_literal_df(df.sparkSession, splits, schema)


def frequent_values(
    df: DataFrame, features: Sequence[str], min_support: float
) -> DataFrame:
    """Return every `category` with support of at least `min_support`, and none below half of it.

    The sketch's count error is at most 3.5 / capacity of the row count. That is well within the
    margin of `min_support` / 4 on either side of the filter threshold.
    """
    k = math.ceil(2 / min_support)
    capacity = math.ceil(20 / min_support)
    sketches = _sketch_features(
        df, features, f"approx_top_k({{column}}, {k}, {capacity})"
    )
    return (
        sketches.select(
            "feature", "n_rows", inline("sketch").alias("category", "n_estimate")
        )
        .filter(col("category").isNotNull())
        .filter(col("n_estimate") >= 0.75 * min_support * col("n_rows"))
        .drop("n_rows")
    )
