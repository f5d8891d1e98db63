"""Exact set similarity join under the Jaccard distance, using Voronoi partitioning.

Two sets match if their distance is at most the radius. Well-separated pivots partition a region
into Voronoi cells, each truncated at the radius, and an outer region. A cell's members (hosts) all
match its pivot, so they need no pairwise comparison. By the triangle inequality, only sets in a
boundary window around the cell can match a member; these (guests) are replicated to the cell. The
outer region is joined recursively with new pivots.

Spark partitions each region until it fits in one task, which then continues locally. The result
has enough edges to preserve the connected components, rather than all matching pairs.
"""

from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bool_or,
    ceil,
    col,
    collect_list,
    desc,
    exists,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from featureloom.llm.arrays import (
    flatten_list_column,
    lengths_to_offsets,
    concat_ranges,
)
from featureloom.llm.steps import broadcast_if_small, stored
from featureloom.operators.ordering import top_k
from featureloom.operators.sizing import union_all

PIVOT_CANDIDATES = 8
# Widens boundary windows to allow for rounding error. Matches use exact integer arithmetic.
_TOLERANCE = 1e-9
# Pivot partitioning has failed if more than this fraction of a region is outside all cells.
_MAX_OUTER_FRACTION = 0.9
_MEMBER_COLUMNS = ["region", "node", "load", "centrality"]


def join_regions(members: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges that span the connected components of `members` within each region.

    `members` has `region`, `node`, `centrality` and `load`, the fraction of a task's capacity
    that the set uses. `sets` has the `shingles` of each node.
    """
    assignments, edges = [], []
    for depth in count():
        loads = members.groupBy("region").agg(
            F.sum("load").alias("total"), F.count("*").alias("n")
        )
        loads = stored(loads.filter(col("n") > 1), "region-loads")
        members = members.join(broadcast_if_small(loads), "region")
        assignments.append(members.filter(col("total") <= 1).select("region", "node"))
        if loads.filter(col("total") > 1).isEmpty():
            break
        distances = _compute_pivot_distances(
            members.filter(col("total") > 1), sets, threshold
        )
        edges.append(
            distances.filter("linked").select("node", col("pivot").alias("other"))
        )
        assignments.append(_build_boundary_regions(distances, float(1 - threshold)))
        outer = distances.groupBy(*_MEMBER_COLUMNS, "total").agg(
            bool_or("linked").alias("linked")
        )
        outer = stored(outer.filter(~col("linked")), "outer-regions")
        split_status = outer.groupBy("region").agg(
            (F.sum("load") > _MAX_OUTER_FRACTION * F.max("total")).alias("undivided")
        )
        outer = outer.join(
            broadcast_if_small(stored(split_status, "progress")), "region"
        )
        outer = outer.withColumn("region", xxhash64("region", lit(depth)))
        assignments.append(_build_block_pair_regions(outer.filter("undivided")))
        members = outer.filter(~col("undivided")).select(_MEMBER_COLUMNS)

    def join_locally(region: pa.Table) -> pa.Table:
        return _RegionJoin(region, threshold).links()

    region_nodes = broadcast_if_small(stored(union_all(assignments), "small-regions"))
    regions = (
        sets.select("node", "shingles").join(region_nodes, "node").groupBy("region")
    )
    return union_all(
        [*edges, regions.applyInArrow(join_locally, "node long, other long")]
    )


def _compute_pivot_distances(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute each member's `distance` to each `pivot` in its region; `linked` flags matches."""

    def jaccard_distance(left: Column, right: Column, union_size: Column) -> Column:
        return 2 - (size(left) + size(right)) / union_size

    def is_near(left: Column, right: Column) -> Column:
        pair = left["pivot_set"], right["pivot_set"]
        return jaccard_distance(*pair, size(array_union(*pair))) <= float(
            2 * (1 - threshold)
        )

    members = stored(members, "large-regions")
    sets = sets.join(broadcast_if_small(members.select("node")), "node", "left_semi")
    sets = sets.select("node", "shingles")
    central_nodes = top_k(
        members, ["region"], [desc("centrality"), "node"], PIVOT_CANDIDATES
    )
    candidate = struct(
        "place", col("node").alias("pivot"), col("shingles").alias("pivot_set")
    )
    candidates = central_nodes.join(sets, "node").groupBy("region")
    candidates = candidates.agg(sort_array(collect_list(candidate)).alias("all"))
    well_separated = F.filter(
        "all",
        lambda pivot, idx: ~exists(
            F.slice("all", 1, idx), lambda other: is_near(pivot, other)
        ),
    )
    pivots = stored(
        candidates.select("region", inline(well_separated)).drop("place"), "pivots"
    )

    pair = (col("shingles"), col("pivot_set"))
    union_size = col("union")
    intersection_size = size(pair[0]) + size(pair[1]) - union_size
    distances = (
        members.join(sets, "node")
        .join(broadcast_if_small(pivots), "region")
        .withColumn("union", size(array_union(*pair)).cast("long"))
        .select(
            *_MEMBER_COLUMNS,
            "total",
            "pivot",
            jaccard_distance(*pair, union_size).alias("distance"),
            (
                intersection_size * threshold.denominator
                >= union_size * threshold.numerator
            ).alias("linked"),
        )
    )
    return stored(distances, "pivot-distances")


def _build_boundary_regions(pivot_distances: DataFrame, radius: float) -> DataFrame:
    """Build regions that pair each guest of a cell with every host near the cell boundary."""
    is_host = col("linked")
    distance = col("distance")
    candidates = pivot_distances.filter(distance <= 2 * radius + _TOLERANCE)
    cells = candidates.groupBy("region", "pivot").agg(
        F.max(when(is_host, distance)).alias("last_host"),
        F.min(when(~is_host, distance)).alias("first_guest"),
        _n_blocks(F.sum(when(is_host, col("load")))).alias("host_blocks"),
        _n_blocks(F.sum(when(~is_host, col("load")))).alias("guest_blocks"),
    )
    lower_bound = when(is_host, col("first_guest") - distance).otherwise(
        distance - col("last_host")
    )
    boundary = candidates.join(
        broadcast_if_small(stored(cells, "cells")), ["region", "pivot"]
    )
    boundary = boundary.filter(lower_bound <= radius + _TOLERANCE)

    def select_by_side(host_value: Column, guest_value: Column) -> Column:
        return when(is_host, host_value).otherwise(guest_value)

    host_blocks = col("host_blocks")
    guest_blocks = col("guest_blocks")
    other_block = col("other")
    block = pmod(xxhash64("node"), select_by_side(host_blocks, guest_blocks))
    region_id = xxhash64(
        "region",
        "pivot",
        select_by_side(block, other_block),
        select_by_side(other_block, block),
    )
    boundary = boundary.withColumn(
        "other",
        explode(sequence(lit(0), select_by_side(guest_blocks, host_blocks) - 1)),
    )
    return boundary.select(region_id.alias("region"), "node")


def _build_block_pair_regions(members: DataFrame) -> DataFrame:
    """Build one region per pair of hash blocks, for regions that pivots cannot partition."""
    n_blocks = _n_blocks(col("total"))
    block = pmod(xxhash64("node"), n_blocks)
    region_id = xxhash64("region", least(block, "other"), greatest(block, "other"))
    members = members.withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
    return members.filter(col("other") != block).select(
        region_id.alias("region"), "node"
    )


def _n_blocks(load: Column) -> Column:
    """Return the number of blocks needed for a pair of blocks to fit in one task."""
    return ceil(2 * load)


class _RegionJoin:
    """In-memory similarity join of one region within a single task."""

    def __init__(self, rows: pa.Table, threshold: Fraction):
        self._nodes = rows["node"].to_numpy()
        self._threshold = threshold
        self._reach = float(1 - threshold) + _TOLERANCE
        shingles, sizes = flatten_list_column(rows["shingles"])
        _, shingle_ids, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        doc_freqs = counts[shingle_ids]
        offsets = lengths_to_offsets(sizes)
        self._sizes = np.diff(offsets)
        self._marks = np.zeros(len(counts), bool)
        self._centrality = np.diff(lengths_to_offsets(doc_freqs)[offsets]) / sizes
        # A shingle unique to one set counts towards its size, but cannot be in any intersection.
        self._shared = shingle_ids[doc_freqs > 1]
        self._offsets = lengths_to_offsets(doc_freqs > 1)[offsets]
        self._labels = np.arange(len(sizes))

    def links(self) -> pa.Table:
        """Return an edge from each node to the smallest id in its component, without self-loops."""
        candidates = np.flatnonzero(self._suffices(np.diff(self._offsets), self._sizes))
        outer = candidates[np.argsort(-self._centrality[candidates], kind="stable")]
        while len(outer) > 1:
            outer = self._join_cell(outer[0], outer[1:])
        min_ids = np.full(len(self._nodes), np.iinfo(np.int64).max)
        np.minimum.at(min_ids, self._labels, self._nodes)
        has_edge = min_ids[self._labels] != self._nodes
        return pa.table(
            {"node": self._nodes[has_edge], "other": min_ids[self._labels][has_edge]}
        )

    def _join_cell(self, pivot: int, candidates: np.ndarray) -> np.ndarray:
        """Merge a pivot's cell and matching guests into one component. Return the outer region."""
        distances, in_cell = self._compare(pivot, candidates)
        hosts = candidates[in_cell]
        host_distances = distances[in_cell]
        self._connect(pivot, hosts)
        is_guest = ~in_cell & (
            distances <= host_distances.max(initial=-1) + self._reach
        )
        for guest, distance in zip(candidates[is_guest], distances[is_guest]):
            if self._labels[guest] != self._labels[pivot]:
                if self._compare(
                    guest, hosts[host_distances >= distance - self._reach]
                )[1].any():
                    self._connect(pivot, [guest])
        return candidates[~in_cell]

    def _compare(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard distance from `query` to each candidate, and a mask of the matches."""
        query_shingles = self._shared[self._offsets[query] : self._offsets[query + 1]]
        starts = self._offsets[candidates]
        lengths = self._offsets[candidates + 1] - starts
        self._marks[query_shingles] = True
        hits = self._marks[self._shared[concat_ranges(starts, lengths)]]
        self._marks[query_shingles] = False
        intersection_size = np.add.reduceat(
            hits, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        union_size = self._sizes[query] + self._sizes[candidates] - intersection_size
        return 1 - intersection_size / union_size, self._suffices(
            intersection_size, union_size
        )

    def _suffices(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        return (
            intersection_size * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )

    def _connect(self, pivot: int, matches: np.ndarray | list) -> None:
        self._labels[np.isin(self._labels, self._labels[matches])] = self._labels[pivot]
