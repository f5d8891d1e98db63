"""Assign the initial regions of the Jaccard join so that every similar pair shares a region.

Unrelated texts are all at distance 1 from each other, so pivots sampled from the whole corpus are
equidistant from nearly every text and cannot partition it. The initial pivots are therefore chosen
by prefix filtering. Shingles are sorted in one global order, rarest first, so two similar texts
must overlap in their prefixes. Each prefix shingle selects one of its texts as the pivot and
assigns all of them to that pivot's region. Texts that share too few prefix shingles are pruned.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    floor,
    get,
    sort_array,
    when,
)

from featureloom.llm.arrays import concat_ranges, split_batches
from featureloom.llm.shingles import BATCH_BYTES, shingle_sets
from featureloom.llm.steps import broadcast_if_small, stored

_HASH_BUCKET_BITS = 20
_SLICES = 256
# Extend each prefix beyond what a single match requires, by one shingle per this many in the set.
_SPARE_EVERY = 32


def assign_initial_regions(
    texts: DataFrame, threshold: Fraction, n_words: int
) -> DataFrame:
    """Return `region`, `tag` and `centrality` rows for texts with a 64-bit `tag` and binary `text`.

    Centrality measures how much of a text's prefix is shared with other texts. If two texts' tags
    collide, both are assigned to the regions of either, so no pairs are lost.
    """
    window = Window.partitionBy("shingle", "salt")
    is_shared = (col("salt") > 0) | (
        F.min("tag").over(window) != F.max("tag").over(window)
    )
    shared = (
        _prefix_shingles(texts, threshold, n_words)
        .withColumn("shared", is_shared)
        .filter("shared")
    )
    shared = stored(shared.select("shingle", "tag", "size", "place"), "shared-shingles")

    # Positional filter: similar texts share at least `slack` + 1 prefix shingles. Unshared shingles
    # before the last of these cannot be in any overlap, which bounds the size of a matching text.
    slack = floor(_ceil_size_fraction(threshold) / _SPARE_EVERY).cast("int")
    n_unshared = get(sort_array("places"), slack) - slack
    denom = threshold.denominator
    numer = threshold.numerator
    candidates = (
        shared.groupBy("tag", "size")
        .agg(collect_set("place").alias("places"))
        .withColumns({"lost": n_unshared, "centrality": F.size("places") / col("size")})
        .withColumn(
            "largest_partner",
            expr(f"(size - lost) * {denom + numer} div {numer} - size"),
        )
        .filter(col("largest_partner") >= _ceil_size_fraction(threshold))
        .drop("places", "lost")
    )
    shared = shared.join(
        broadcast_if_small(stored(candidates, "live-texts")), ["tag", "size"]
    )
    can_be_smaller = col("size") <= col("largest_partner")
    pivots = shared.groupBy("shingle").agg(
        F.min("tag").alias("region"),
        F.max("tag").alias("last"),
        F.min(when(can_be_smaller, col("size"))).alias("smallest"),
    )
    pivots = stored(
        pivots.filter("region <> last").dropna().drop("last"), "elected-pivots"
    )

    # Each text can discard up to `slack` / 2 matches, which prunes regions assigned by chance.
    by_match_count = Window.partitionBy("tag", "size").orderBy("n", desc("region"))
    regions = (
        shared.join(pivots, "shingle")
        .filter(col("smallest") <= col("largest_partner"))
        .groupBy("region", "tag", "size", "centrality")
        .agg(F.size(collect_set("place")).alias("n"))
        .withColumn("ignored", F.sum("n").over(by_match_count))
        .filter(2 * col("ignored") > slack)
    )
    return stored(regions.select("region", "tag", "centrality"), "first-regions")


def _ceil_size_fraction(ratio: Fraction) -> Column:
    """Return ceil(`size` * `ratio`) using integer arithmetic."""
    return expr(
        f"(size * {ratio.numerator}L + {ratio.denominator - 1}) div {ratio.denominator}"
    )


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _HASH_BUCKET_BITS)).view(np.int64)


def _count_hash_buckets(texts: DataFrame, n_words: int) -> np.ndarray:
    """Count the shingles of all texts in each of a fixed number of hash buckets."""

    def to_batch(
        slice_ids: Iterable[int], slices: Iterable[np.ndarray]
    ) -> pa.RecordBatch:
        counts = pa.array([counts.tobytes() for counts in slices], pa.binary())
        return pa.record_batch(
            {"slice": pa.array(slice_ids, pa.int64()), "counts": counts}
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _HASH_BUCKET_BITS, np.int64)
        for batch in split_batches(batches, "text", BATCH_BYTES):
            np.add.at(
                counts, _cells(shingle_sets(batch["text"].to_pylist(), n_words)[0]), 1
            )
        if counts.any():
            yield to_batch(range(_SLICES), counts.reshape(_SLICES, -1))

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for slice_id, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                sums[slice_id] += np.frombuffer(counts.as_buffer(), np.int64)
        yield to_batch(list(sums), sums.values())

    schema = "slice long, counts binary"
    partial_counts = texts.select("text").mapInArrow(count_partition, schema)
    slices = partial_counts.repartition("slice").mapInArrow(merge_counts, schema)
    count_bytes = b"".join(counts for _, counts in sorted(slices.collect()))
    return np.frombuffer(count_bytes or bytes(8 << _HASH_BUCKET_BITS), np.int64)


def _prefix_shingles(texts: DataFrame, threshold: Fraction, n_words: int) -> DataFrame:
    """Return each text's prefix shingles with their zero-based position (`place`) and set `size`.

    Shingles are ordered by hash bucket frequency. Any global order gives the same links; this one
    keeps common passages out of the prefixes. Shingles in a hot bucket get a positive `salt`.
    """
    counts = _count_hash_buckets(texts, n_words)
    skew_limit = 2 * int(np.median(counts)) + 128
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(counts)

    def extract_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BATCH_BYTES):
            shingles, offsets = shingle_sets(batch["text"].to_pylist(), n_words)
            sizes = np.diff(offsets)
            freqs = broadcast_counts.value.take(_cells(shingles))
            max_unmatched = (
                sizes + -sizes * threshold.numerator // threshold.denominator
            )
            lengths = np.minimum(max_unmatched + 1 + sizes // _SPARE_EVERY, sizes)

            # The sets are sorted by hash, so the position in the low 32 bits breaks ties by hash.
            sort_keys = np.minimum(freqs, 2**31 - 1) << 32 | np.arange(len(freqs))
            for start, size in zip(offsets.tolist(), sizes.tolist()):
                sort_keys[start : start + size].sort()
            prefix_idx = (
                sort_keys.take(concat_ranges(offsets[:-1], lengths)) & 2**32 - 1
            )
            tags = np.repeat(batch["tag"].to_numpy(), lengths)
            freqs = freqs[prefix_idx]
            yield pa.record_batch(
                {
                    "shingle": shingles[prefix_idx].view(np.int64),
                    "salt": np.where(
                        freqs > skew_limit, 1 + tags % (freqs // skew_limit + 1), 0
                    ),
                    "tag": tags,
                    "size": np.repeat(sizes, lengths),
                    "place": concat_ranges(0, lengths),
                }
            )

    return texts.mapInArrow(
        extract_prefixes, "shingle long, salt long, tag long, size long, place long"
    )
