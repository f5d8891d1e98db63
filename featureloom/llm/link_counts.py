"""Count each set's Jaccard similarity links without materializing the pairs.

Each region is split into blocks, and a task compares one block with itself or with another block.
When two sets share several regions, their link is counted only in the region with the smallest id.
The work is quadratic in the region size, but a task outputs only one sum per set.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from featureloom.llm.arrays import flatten_list_column
from featureloom.llm.steps import broadcast_if_small, stored

_MATRIX_COLUMNS = 4096


def count_links(members: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `n_links` for each linked `node`: the sum of `copies` over its neighbours.

    `members` has the columns region, node, copies and `load`, the fraction of a task's capacity
    that the set uses. `sets` has the `shingles` of each node.
    """
    nodes = members.groupBy("node", "copies", "load").agg(
        collect_set("region").alias("regions")
    )
    members = stored(nodes, "node-regions").withColumn("region", explode("regions"))
    block_counts = members.groupBy("region").agg(
        ceil(2 * F.sum("load")).alias("n_blocks"), count("*").alias("n")
    )
    block_counts = stored(block_counts.filter(col("n") > 1), "region-blocks")
    tiles = (
        members.join(broadcast_if_small(block_counts), "region")
        .withColumn(
            "earlier", F.filter("regions", lambda region: region < col("region"))
        )
        .withColumn("block", pmod(xxhash64("node"), col("n_blocks")))
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select("region", "low", "high", "block", "node", "copies", "earlier")
    )

    def count_tile(tile: pa.Table) -> pa.Table:
        return _count_tile_links(tile, threshold)

    return (
        sets.select("node", "shingles")
        .join(broadcast_if_small(stored(tiles, "tiles")), "node")
        .groupBy("region", "low", "high")
        .applyInArrow(count_tile, "node long, n_links long")
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _count_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Count links between blocks `low` and `high`, skipping pairs sharing an `earlier` region."""
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    low_mask, high_mask = (blocks == tile[side][0].as_py() for side in ("low", "high"))
    shingles, sizes = flatten_list_column(tile["shingles"])
    intersection = _intersection_sizes(shingles, sizes, low_mask, high_mask)
    union = sizes[low_mask, None] - intersection + sizes[high_mask]
    linked = intersection * threshold.denominator >= union * threshold.numerator
    linked &= (
        _intersection_sizes(*flatten_list_column(tile["earlier"]), low_mask, high_mask)
        == 0
    )
    linked &= nodes[low_mask, None] != nodes[high_mask]
    counts = np.zeros(len(nodes), np.int64)
    counts[low_mask], counts[high_mask] = (
        linked @ copies[high_mask],
        copies[low_mask] @ linked,
    )
    return pa.table({"node": nodes[counts > 0], "n_links": counts[counts > 0]})


def _intersection_sizes(
    values: np.ndarray, sizes: np.ndarray, low_mask: np.ndarray, high_mask: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between the low and high sets by matrix multiplication.

    Values that occur only once are skipped, so a set's intersection with itself is not valid.
    """
    _, value_ids, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = counts[value_ids] > 1
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[shared]
    columns = np.cumsum(counts > 1)[value_ids[shared]] - 1
    n_columns = np.count_nonzero(counts > 1)
    intersection = np.zeros((low_mask.sum(), high_mask.sum()), np.int64)
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        in_chunk = (start <= columns) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sizes), min(n_columns - start, _MATRIX_COLUMNS)), np.float32
        )
        incidence[set_indices[in_chunk], columns[in_chunk] - start] = 1
        intersection += (incidence[low_mask] @ incidence[high_mask].T).astype(np.int64)
    return intersection
