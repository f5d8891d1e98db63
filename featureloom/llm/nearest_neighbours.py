"""Approximate search for the largest inner products, in inverted lists with an adaptive scan.

Rows are rotated, assigned to the list of their nearest centroid, and stored in column blocks.
Lists are packed into shards of bounded size, and a long list is split over several. A task scans
one shard for one block of the queries that probe it, so a shard is shuffled only as often as its
own queries need. Each side is copied once per part of the other, so parts are as large as a task's
memory allows.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    hypot,
    lit,
    mode,
    pmod,
    sequence,
    xxhash64,
)

from featureloom.llm.adaptive_scan import TopKScan, SearchSpace
from featureloom.llm.arrays import (
    flatten_list_column,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from featureloom.llm.steps import broadcast_if_small, hash_sample, stored
from featureloom.operators.ordering import top_k
from featureloom.operators.sizing import create_literal_df

BLOCK_DIMENSIONS = 16
# A task holds about this many vector components of its shard at most, and as many of its queries.
TASK_COMPONENTS = 1 << 22
_SLICE_ROWS = 1024
_SAMPLE_PER_LIST = 16
_SLICE_SCHEMA = (
    "shard long, list long, ids array<long>, blocks array<binary>, vectors binary"
)


def prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """A stored table of `vec_id` and `vector`, in double precision.

    Left out are rows without an id, and vectors that are null, zero, hold a null or non-finite
    value, or differ in length from most others. Of several vectors with one id the least counts.
    Other columns are not read.
    """
    rows = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    finite = forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    rows = rows.dropna().filter(finite & exists("vector", lambda value: value != 0))
    (width,) = rows.agg(mode(F.size("vector"), True)).first()
    rows = rows.filter(F.size("vector") == lit(width)).groupBy("vec_id")
    return stored(rows.agg(F.min("vector").alias("vector")), "vectors")


@dataclass(frozen=True)
class ShardLayout:
    """The rows in each list, and the shards from `first_shards` on that hold its `n_parts`."""

    space: SearchSpace
    sizes: np.ndarray
    first_shards: np.ndarray
    n_parts: np.ndarray


@dataclass(frozen=True)
class VectorIndex:
    """`slices` holds shard, list, ids, rotated column `blocks` and the original `vectors`."""

    slices: DataFrame
    layout: ShardLayout


def build_index(
    vectors: DataFrame,
    sample_size: int = 20_000,
    shard_rows: int | None = None,
    seed: int = 0,
) -> VectorIndex:
    """Index every row of `usable_vectors`. Centroids are fitted on at most `sample_size` rows.

    `shard_rows` defaults to `rows_per_shard`.
    """
    norm = aggregate("vector", lit(0.0), lambda length, value: hypot(length, value))
    n_rows, scale, width = vectors.agg(
        count("*"), F.max(norm), F.max(F.size("vector"))
    ).first()
    random = np.random.default_rng(seed)
    width = width or 1
    rotation, _ = np.linalg.qr(random.standard_normal((width + 1, width + 1)))
    shard_rows = shard_rows or rows_per_shard(n_rows, width)
    space = SearchSpace(scale or 1.0, rotation, np.zeros((1, width + 1), np.float32))
    if n_rows:
        sample = hash_sample(
            vectors, n_rows, sample_size, xxhash64("vec_id", lit(seed))
        )
        points = space.rows(_to_matrix(sample.toArrow()["vector"]))
        n_lists = min(math.isqrt(n_rows), len(points) // _SAMPLE_PER_LIST + 1)
        space = _fit_kmeans(space, points, n_lists)

    @arrow_udf("long")
    def nearest_list(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in _slice_batches(columns):
            points = space.rows(_to_matrix(column))
            yield pa.array(space.list_distances(points).argmin(axis=1))

    def pack(rows: pa.Table) -> pa.Table:
        return pa.concat_tables(
            [
                _pack_slice(some, space)
                for some in _slice_batches([rows.sort_by("vec_id")])
            ]
        )

    assigned = stored(
        vectors.withColumn("list", nearest_list("vector")), "assigned-vectors"
    )
    layout = _plan_shard_layout(
        space, dict(assigned.groupBy("list").count().collect()), shard_rows
    )
    places = zip(
        range(len(layout.sizes)), layout.first_shards.tolist(), layout.n_parts.tolist()
    )
    places = create_literal_df(
        vectors.sparkSession, list(places), "list long, first long, n_parts long"
    )
    slices = (
        assigned.join(broadcast(places), "list")
        .withColumn("shard", col("first") + pmod(xxhash64("vec_id"), "n_parts"))
        .groupBy("shard", "list")
        .applyInArrow(pack, _SLICE_SCHEMA)
    )
    return VectorIndex(stored(slices, "vector-index"), layout)


def rows_per_shard(n_rows: int, width: int) -> int:
    """Shards grow with the root of the rows, and so does their number, until one fills a task."""
    return min(max(32 * math.isqrt(n_rows), _SLICE_ROWS), _rows_per_task(width))


def _rows_per_task(width: int) -> int:
    return max(TASK_COMPONENTS // width, 1)


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_list_column(column)[0].reshape(len(column), -1)


def _slice_batches(batches: Iterable) -> Iterator:
    for batch in batches:
        yield from (
            batch.slice(start, _SLICE_ROWS)
            for start in range(0, len(batch), _SLICE_ROWS)
        )


def _fit_kmeans(
    space: SearchSpace, points: np.ndarray, n_lists: int, rounds: int = 10
) -> SearchSpace:
    """Lloyd's algorithm, from the first points of a sample in random order."""
    space = replace(space, centroids=points[:n_lists])
    for _ in range(rounds):
        _, lists, counts = np.unique(
            space.list_distances(points).argmin(axis=1),
            return_inverse=True,
            return_counts=True,
        )
        sums = np.add.reduceat(
            points[np.argsort(lists, kind="stable")], lengths_to_offsets(counts)[:-1]
        )
        space = replace(space, centroids=(sums / counts[:, None]).astype(np.float32))
    return space


def _plan_shard_layout(
    space: SearchSpace, counts: dict[int, int], shard_rows: int
) -> ShardLayout:
    sizes = np.array([counts.get(number, 0) for number in range(len(space.centroids))])
    n_parts = np.maximum(-(-sizes // shard_rows), 1)
    first_shards, shard, filled = [], 0, 0
    for size, parts in zip(sizes, n_parts):
        if filled + size > shard_rows:
            shard, filled = shard + 1, 0
        first_shards.append(shard)
        shard, filled = shard + parts - 1, filled + size
    return ShardLayout(space, sizes, np.array(first_shards), n_parts)


def _pack_slice(rows: pa.Table, space: SearchSpace) -> pa.Table:
    points = space.rows(vectors := _to_matrix(rows["vector"]))
    blocks = np.array_split(points, max(points.shape[1] // BLOCK_DIMENSIONS, 1), axis=1)
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "list": rows["list"][:1],
            "ids": [rows["vec_id"].to_numpy()],
            "blocks": [[block.tobytes() for block in blocks]],
            "vectors": [_downcast_if_lossless(vectors).tobytes()],
        }
    )


def _downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """The vectors in single precision, if that changes no component."""
    with np.errstate(over="ignore"):
        single = vectors.astype(np.float32)
    return single if np.array_equal(single, vectors) else vectors


def _unpack_vectors(rows: dict, space: SearchSpace) -> np.ndarray:
    """The vectors of a slice, in double precision again."""
    size = len(rows["vectors"]) // (len(rows["ids"]) * space.width)
    return (
        np.frombuffer(rows["vectors"], f"f{size}")
        .astype(np.float64)
        .reshape(-1, space.width)
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    n_probes: int,
    confidence: float = 2.1,
    block_queries: int | None = None,
) -> DataFrame:
    """For each of the `usable_vectors` given as queries: query_id, rank, vec_id and score.

    A query probes its `n_probes` nearest lists, and more if these hold fewer than k other rows.
    It never finds the row of its own id. The score is the inner product of the original vectors;
    ties go to the smaller id. With fewer than k rows all are returned, and without queries or
    rows none. All lists and an infinite `confidence` give the exact answer. A task takes about
    `block_queries` at most, by default as many as fit it with their k results.
    """
    block_queries = block_queries or _rows_per_task(index.layout.space.width + 2 * k)

    def best(found: DataFrame) -> DataFrame:
        return top_k(found, ["query_id"], [desc("score"), "vec_id"], k)

    # The nearest lists come first, and give the other tasks a score to beat from the start.
    head = n_probes // 8 + 1
    unbounded = queries.withColumn("floor", lit(-math.inf))
    first = _probe(index, unbounded, range(head), k, confidence, block_queries)
    first = stored(best(first), "first-neighbours")
    floors = (
        first.filter(col("place") == k)
        .select("query_id", "score")
        .toDF("vec_id", "floor")
    )
    bounded = queries.join(floors, "vec_id", "left").fillna({"floor": -math.inf})
    rest = _probe(
        index, bounded, range(head, max(n_probes, head)), k, confidence, block_queries
    )
    found = best(first.drop("place").unionByName(rest))
    return found.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _probe(
    index: VectorIndex,
    queries: DataFrame,
    turns: range,
    k: int,
    confidence: float,
    block_size: int,
) -> DataFrame:
    """The k best rows per query and shard, in the lists that are at these turns in its order."""
    layout = index.layout

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _route_queries(batch, layout, turns, k) for batch in _slice_batches(batches)
        )

    def scan(probes: pa.Table, slices: pa.Table) -> pa.Table:
        return _scan_shard(probes, slices, layout.space, k, confidence)

    probes = queries.select("vec_id", "vector", "floor").mapInArrow(
        route,
        "vec_id long, vector array<double>, floor double, shard long, lists array<long>",
    )
    probes, slices = salt_probes(probes, index.slices, block_size)
    pairs = probes.groupBy("shard", "block").cogroup(slices.groupBy("shard", "block"))
    return pairs.applyInArrow(scan, "query_id long, vec_id long, score double")


def salt_probes(
    probes: DataFrame, slices: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Give the probes of each `shard` a `block`, and repeat its slices once for each of its blocks.

    A block has about `block_size` probes at most. A shard that nothing probes is left out.
    """
    demand = probes.groupBy("shard").agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    demand = broadcast_if_small(stored(demand, "shard-blocks"))

    def in_blocks(rows: DataFrame, block: Column) -> DataFrame:
        return rows.join(demand, "shard").select(*rows.columns, block.alias("block"))

    own = pmod(xxhash64("vec_id"), "n_blocks")
    every = explode(sequence(lit(0), col("n_blocks") - 1))
    return in_blocks(probes, own), in_blocks(slices, every)


def _route_queries(
    queries: pa.RecordBatch, layout: ShardLayout, turns: range, k: int
) -> pa.RecordBatch:
    """Each query once per shard that it needs, with the lists to scan there."""
    points = layout.space.queries(_to_matrix(queries["vector"]))
    order = np.argsort(layout.space.list_distances(points), axis=1, kind="stable")
    sizes = layout.sizes[order]
    turn = np.arange(order.shape[1])
    # Lists that a query needs in order to see k other rows all count as its first.
    turn = np.where(np.cumsum(sizes, axis=1) - sizes <= k, 0, turn)
    askers, places = np.nonzero(
        (turn >= turns.start) & (turn < turns.stop) & (sizes > 0)
    )
    lists = order[askers, places]
    parts = layout.n_parts[lists]
    shards = concat_ranges(layout.first_shards[lists], parts)
    askers = np.repeat(askers, parts)
    lists = np.repeat(lists, parts)
    order = np.lexsort([shards, askers])
    starts = np.flatnonzero(
        run_start_mask(askers[order]) | run_start_mask(shards[order])
    )
    firsts = order[starts]
    routed = queries.take(askers[firsts]).append_column(
        "shard", pa.array(shards[firsts])
    )
    return routed.append_column(
        "lists", to_list_array(lists[order], np.append(starts, len(order)))
    )


def _scan_shard(
    probes: pa.Table, slices: pa.Table, space: SearchSpace, k: int, confidence: float
) -> pa.Table:
    if not len(probes):
        return pa.table(
            {
                "query_id": probes["vec_id"],
                "vec_id": probes["vec_id"],
                "score": probes["floor"],
            }
        )
    query_ids, (lists, counts) = probes["vec_id"].to_numpy(), flatten_list_column(
        probes["lists"]
    )
    askers = np.repeat(np.arange(len(probes)), counts)
    scan = TopKScan(
        space, query_ids, _to_matrix(probes["vector"]), probes["floor"].to_numpy(), k
    )
    for rows in sorted(slices.to_pylist(), key=lambda rows: rows["ids"][0]):
        ids = np.array(rows["ids"])
        blocks = [
            np.frombuffer(block, np.float32).reshape(len(ids), -1)
            for block in rows["blocks"]
        ]
        vectors = _unpack_vectors(rows, space)
        visitors = askers[lists == rows["list"]]
        for start in range(0, len(visitors), _SLICE_ROWS):
            scan.visit(
                visitors[start : start + _SLICE_ROWS], ids, blocks, vectors, confidence
            )
    found = scan.scores > -np.inf
    query_ids = np.repeat(query_ids, found.sum(axis=1))
    return pa.table(
        {"query_id": query_ids, "vec_id": scan.rows[found], "score": scan.scores[found]}
    )


def recall_by_probes(
    index: VectorIndex, queries: DataFrame, k: int, sample_size: int = 256
) -> np.ndarray:
    """The share of the true neighbours that lie in a query's first 1, 2, ... lists.

    It is measured by brute force over all rows, for at most `sample_size` of the queries.
    """
    space = index.layout.space
    sample = hash_sample(
        queries, queries.count(), sample_size, xxhash64("vec_id")
    ).toArrow()
    if not len(sample):
        return np.ones(len(space.centroids))
    ids = sample["vec_id"].to_numpy()
    vectors = _to_matrix(sample["vector"])

    def brute_force(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = np.full((len(ids), k), -np.inf)
        lists = np.zeros((len(ids), k), np.int64)
        for rows in (rows for batch in batches for rows in batch.to_pylist()):
            more = vectors @ _unpack_vectors(rows, space).T
            more[ids[:, None] == rows["ids"]] = -np.inf
            scores = np.hstack([scores, more])
            lists = np.hstack([lists, np.full(more.shape, rows["list"])])
            best = np.argpartition(scores, -k, axis=1)[:, -k:]
            scores = np.take_along_axis(scores, best, 1)
            lists = np.take_along_axis(lists, best, 1)
        found = scores > -np.inf
        yield pa.record_batch(
            {"query": found.nonzero()[0], "list": lists[found], "score": scores[found]}
        )

    scored = index.slices.drop("blocks").mapInArrow(
        brute_force, "query long, list long, score double"
    )
    truth = top_k(scored, ["query"], [desc("score"), "list"], k).toArrow()
    order = np.argsort(
        space.list_distances(space.queries(vectors)), axis=1, kind="stable"
    )
    turns = np.argsort(order, axis=1)[
        truth["query"].to_numpy(), truth["list"].to_numpy()
    ]
    found = np.cumsum(np.bincount(turns, minlength=len(space.centroids)))
    return found / len(turns) if len(turns) else np.ones(len(found))


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """`search` with the fewest probes that reach the given recall on a sample of the queries."""
    n_probes = int(np.searchsorted(recall_by_probes(index, queries, k), recall)) + 1
    return search(index, queries, k, n_probes)
