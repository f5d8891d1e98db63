"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Within a source, the documents' expected copy counts are accumulated from a single random offset,
and a document is emitted once for every integer boundary its interval crosses. Documents are
ordered by size, so a source's sampled word count misses its target by at most its longest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from featureloom.functions import collection_literal
from featureloom.llm.steps import (
    WORD,
    broadcast_if_small,
    document_join_condition,
    stored,
    document_version,
)
from featureloom.operators.ordering import with_running_totals

# Expected copies are fixed-point integers with this many fractional bits, so the sums are exact.
_DECIMAL_PLACES = 24


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    weight_index = ((col("source_rank") - 1) % len(weights)).cast("int")
    return get(collection_literal(list(weights), "array<double>"), weight_index)


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to `default`."""
    weight_map = map_from_arrays(
        collection_literal(list(weights), "array<string>"),
        collection_literal(list(weights.values()), "array<double>"),
    )
    return coalesce(try_element_at(weight_map, col("source")), lit(float(default)))


def plan_mix(
    documents: DataFrame,
    weight: Column,
    epochs: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    A budget of `epochs` times the corpus word count is split across sources by `weight`, an
    expression over `source`, `source_rank` and `source_size`. Each `target` is capped at
    `max_epochs` times the source size, and the excess is redistributed to the other sources.

    Returns doc_id, version, source, size, source_size, target, copies and n_rows. Rows with the
    same id, source and text are grouped, and each of the group's `n_rows` is sampled `copies`
    times. Null sources and ids are treated as ordinary values. Null and blank texts have size 0; a
    source with no words or no positive weight is not sampled. Empty input returns no rows. Other
    columns are not read.
    """
    sizes = documents.select(
        "doc_id",
        document_version(documents).alias("version"),
        "source",
        zeroifnull(regexp_count("text", lit(WORD))).cast("long").alias("size"),
    )
    sizes = stored(
        sizes.groupBy(sizes.columns).agg(count("*").alias("n_rows")), "word-counts"
    )
    targets = broadcast_if_small(
        _compute_source_targets(sizes, weight, epochs, max_epochs)
    )

    sampling_rate = zeroifnull(try_divide("target", "source_size"))
    expected_copies = (
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
        .drop(targets["source"])
        .withColumn(
            "expected", F.round(sampling_rate * 2**_DECIMAL_PLACES).cast("long")
        )
    )
    sort_keys = [col("size") * col("n_rows"), xxhash64("version", lit(seed)), "doc_id"]
    totals = with_running_totals(
        expected_copies, sort_keys, ["expected"], by=["source_rank"]
    )

    offset = pmod(xxhash64("source", lit(seed)), lit(2**_DECIMAL_PLACES))
    end = offset + col("running_expected")
    copies = shiftright(end, _DECIMAL_PLACES) - shiftright(
        end - col("expected"), _DECIMAL_PLACES
    )
    return totals.select(
        *sizes.columns, "source_size", "target", copies.alias("copies")
    )


def _compute_source_targets(
    sizes: DataFrame, weight: Column, epochs: float, max_epochs: float
) -> DataFrame:
    """Compute each source's `target` by water-filling: min(cap, weight * level) for a shared level.

    Sources reach their caps in order of cap / weight. Assuming that all preceding sources are
    capped gives one candidate level per source, and the true level is the maximum of these. This
    avoids iterating or collecting the sources to the driver.
    """
    n_words = F.sum(col("size") * col("n_rows")).alias("source_size")
    ranked = with_running_totals(
        sizes.groupBy("source").agg(n_words), [asc_nulls_last("source")]
    )
    sources = ranked.withColumnRenamed("place", "source_rank").withColumns(
        {
            "weight": greatest(weight, lit(0.0)),
            "cap": col("source_size") * float(max_epochs),
        }
    )
    sources = stored(sources, "sources")

    sort_keys = [try_divide("cap", "weight").asc_nulls_last(), "source_rank"]
    totals = with_running_totals(sources, sort_keys, ["source_size", "cap", "weight"])
    words_left = epochs * col("total_source_size") - (col("running_cap") - col("cap"))
    weight_left = col("total_weight") - col("running_weight") + col("weight")
    (level,) = (
        totals.filter(col("weight") > 0).agg(F.max(words_left / weight_left)).first()
    )
    target = least("cap", col("weight") * (level or 0.0)).alias("target")
    return sources.select("source", "source_rank", "source_size", target)


def mix_sources(
    documents: DataFrame,
    weight: Column,
    epochs: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Sample and replicate documents according to `plan_mix`, keeping all columns unchanged."""
    plan = plan_mix(documents, weight, epochs, max_epochs, seed).filter(
        col("copies") > 0
    )
    plan = stored(plan.select("doc_id", "version", "source", "copies"), "mix")
    join_condition = document_join_condition(documents, plan) & documents[
        "source"
    ].eqNullSafe(plan["source"])
    sampled = documents.join(broadcast_if_small(plan), join_condition)
    return sampled.select(
        inline(array_repeat(struct(documents["*"]), plan["copies"].cast("int")))
    )
