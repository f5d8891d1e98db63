"""Resharding with minimal data movement.

Each Parquet file of a table is a source shard. A minimum-cost flow from source sizes to target
capacities determines how many bytes go to each shard, and is rounded to blocks of consecutive rows.
Only files that lose a block are rewritten. Rows are not shuffled: a row's file and row index fully
determine its assignment.
"""

import heapq
import math
from collections import defaultdict, deque
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, octet_length, struct, zeroifnull

from featureloom.llm.flow import FlowNetwork
from featureloom.llm.steps import broadcast_if_small, stored, text_bytes
from featureloom.operators.sizing import collect_bounded, create_literal_df
from featureloom.sources.storage import require_path_absent
from featureloom.workspace import write_table

MAX_SOURCE_SHARDS = 1_000_000
_PLAN_SCHEMA = (
    "file string, block long, block_rows long, n_rows long, size long, "
    "shard int, first_slot long, moved boolean"
)


class Block(NamedTuple):
    """Consecutive rows of a file that move as a unit."""

    file: str
    number: int
    n_rows: int
    size: int


class Transfer(NamedTuple):
    """Bytes assigned from a source shard to a target; `moved` is false if they stay in place."""

    file: str
    shard: int
    size: int
    moved: bool


def document_size() -> Column:
    """Return the UTF-8 byte length of `text` (zero for null), plus one for the separator."""
    return octet_length(text_bytes("text")).cast("long") + 1


def reshard(
    df: DataFrame,
    capacities: Sequence[float],
    output_path: str,
    size_col: Column | None = None,
    n_blocks: int = 16_384,
) -> DataFrame:
    """Distribute rows across target shards in proportion to their capacities.

    Returns every row with its `shard`, its `slot` in that shard (contiguous from 0) and a `moved`
    flag. The input is split into about `n_blocks` blocks, and each shard is within one block of its
    target size. `output_path` must not exist. The block list is written there as `plan`, and rows
    from affected files under `rewritten/shard=N`. Source files are never modified or deleted.

    Input that is not a plain Parquet scan is materialized first. Duplicate rows and texts get no
    special handling and may land in different shards. Rows are never split, regardless of size.
    Empty input returns no rows. Existing `shard`, `slot` and `moved` columns are replaced.
    """
    if min(capacities, default=0) < 0 or sum(capacities) <= 0:
        raise ValueError("Capacities must not be negative, and one must be positive")
    spark = df.sparkSession
    size_col = document_size() if size_col is None else size_col
    require_path_absent(spark, output_path)
    indexed_df, sizes_df, file_stats = _measure_row_sizes(
        df.drop("shard", "slot", "moved"), size_col
    )

    total_size = sum(stats.size for stats in file_stats)
    rows_per_block = {
        stats.file: math.ceil(
            stats.n_rows / max(math.ceil(n_blocks * stats.size / max(total_size, 1)), 1)
        )
        for stats in file_stats
    }
    block_rows_df = stored(
        create_literal_df(spark, [*rows_per_block.items()], "file string, rows long"),
        "cuts",
    )
    block_rows_df = broadcast_if_small(block_rows_df)
    block_col = expr("place div rows").alias("block")
    block_stats_df = (
        sizes_df.join(block_rows_df, "file")
        .groupBy("file", block_col)
        .agg(count("*"), F.sum("size"))
    )
    blocks = sorted(
        Block(*row)
        for row in collect_bounded(block_stats_df, n_blocks + len(file_stats), "blocks")
    )

    target_sizes = _allocate_proportionally(total_size, capacities)
    transfers = plan_transfers(
        {stats.file: stats.size for stats in file_stats}, target_sizes
    )
    in_place_shards = {
        transfer.file: transfer.shard for transfer in transfers if not transfer.moved
    }
    plan_rows, affected_files = [], set()
    for shard, shard_blocks in enumerate(
        assign_blocks(blocks, transfers, target_sizes)
    ):
        slot = 0
        for moved, (file, block_index, n_rows, n_bytes) in sorted(
            (in_place_shards.get(block.file) != shard, block) for block in shard_blocks
        ):
            plan_rows.append(
                (
                    file,
                    block_index,
                    rows_per_block[file],
                    n_rows,
                    n_bytes,
                    shard,
                    slot,
                    moved,
                )
            )
            slot += n_rows
            if moved:
                affected_files.add(file)
    plan_df = write_table(
        create_literal_df(spark, plan_rows, _PLAN_SCHEMA), f"{output_path}/plan"
    )

    assignments_df = broadcast_if_small(
        plan_df.select("file", "block", "shard", "first_slot", "moved")
    )
    slot = (col("first_slot") + col("place") % col("rows")).alias("slot")
    assigned_df = (
        indexed_df.join(block_rows_df, "file")
        .select("*", block_col)
        .join(assignments_df, ["file", "block"])
    )
    is_unchanged = col("file").isin(sorted(in_place_shards.keys() - affected_files))
    unchanged_df, rewritten_df = (
        assigned_df.filter(condition).select("row.*", slot, "moved", "shard")
        for condition in (is_unchanged, ~is_unchanged)
    )
    rewritten_df.write.partitionBy("shard").parquet(f"{output_path}/rewritten")
    return unchanged_df.union(
        spark.read.schema(rewritten_df.schema).parquet(f"{output_path}/rewritten")
    )


def _measure_row_sizes(
    df: DataFrame, size_col: Column
) -> tuple[DataFrame, DataFrame, list[Row]]:
    """Return rows tagged with file, row index and size; that metadata alone; and per-file totals."""

    def measure(source_df: DataFrame) -> tuple[DataFrame, DataFrame, list[Row]]:
        metadata = source_df.metadataColumn("_metadata")
        indexed_df = source_df.select(
            struct("*").alias("row"),
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("place"),
            zeroifnull(size_col).cast("long").alias("size"),
        )
        sizes_df = stored(indexed_df.drop("row"), "row-sizes")
        file_stats_df = sizes_df.groupBy("file").agg(
            count("*").alias("n_rows"),
            F.sum("size").alias("size"),
            F.max("place").alias("last"),
        )
        return (
            indexed_df,
            sizes_df,
            sorted(collect_bounded(file_stats_df, MAX_SOURCE_SHARDS, "old shards")),
        )

    if _has_row_numbers(df):
        indexed_df, sizes_df, file_stats = measure(df)
        if all(stats.n_rows == stats.last + 1 for stats in file_stats):
            return indexed_df, sizes_df, file_stats
    return measure(stored(df, "old-shards"))


def _has_row_numbers(df: DataFrame) -> bool:
    try:
        df.select(df.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        return False
    return True


def _allocate_proportionally(total: int, capacities: Sequence[float]) -> list[int]:
    """Return integers proportional to `capacities` that sum to `total`."""
    prefix_sums = list(accumulate(map(Fraction, capacities), initial=0))
    return [
        total * high // prefix_sums[-1] - total * low // prefix_sums[-1]
        for low, high in pairwise(prefix_sums)
    ]


def plan_transfers(
    source_sizes: Mapping[str, int], capacities: Sequence[int]
) -> list[Transfer]:
    """Plan transfers that fit the source shards into `capacities` while moving the fewest bytes.

    Source and target shards are paired in descending size order, and data staying within a pair
    costs nothing. All other routes cost one per byte and pass through a shared hub node, so the
    network size is linear in the number of shards.
    """
    if sum(capacities) < sum(source_sizes.values()):
        raise ValueError("The new shards cannot hold the old ones")
    files = sorted(source_sizes, key=lambda file: (-source_sizes[file], file))
    shards = sorted(range(len(capacities)), key=lambda shard: -capacities[shard])
    network, (source, hub, sink) = FlowNetwork(), (object(), object(), object())
    for file in files:
        network.connect(source, file, source_sizes[file])
    for shard in shards:
        network.connect(shard, sink, capacities[shard])
    in_place_edges = {
        pair: network.connect(*pair, source_sizes[pair[0]])
        for pair in zip(files, shards)
    }
    to_hub_edges = {
        file: network.connect(file, hub, source_sizes[file], cost=1) for file in files
    }
    from_hub_edges = {
        shard: network.connect(hub, shard, capacities[shard]) for shard in shards
    }
    network.send(source, sink)

    transfers = [
        Transfer(*pair, edge.flow, False) for pair, edge in in_place_edges.items()
    ]
    demands = deque(
        (shard, edge.flow) for shard, edge in from_hub_edges.items() if edge.flow
    )
    for file, edge in to_hub_edges.items():
        remaining = edge.flow
        while remaining:
            shard, demand = demands.popleft()
            transfers.append(
                Transfer(file, shard, transfer_size := min(remaining, demand), True)
            )
            remaining -= transfer_size
            if transfer_size < demand:
                demands.appendleft((shard, demand - transfer_size))
    return transfers


def assign_blocks(
    blocks: Sequence[Block], transfers: Sequence[Transfer], capacities: Sequence[int]
) -> list[list[Block]]:
    """Return the blocks assigned to each target shard.

    Each transfer greedily takes the largest blocks from its file that fit. The few remaining blocks
    go to the shards with the most free capacity.
    """
    pending_by_file = defaultdict(list)
    for block in sorted(blocks, key=lambda block: -block.size):
        pending_by_file[block.file].append(block)
    shards = [[] for _ in capacities]
    for file, shard, remaining_bytes, _ in transfers:
        for block in pending_by_file.pop(file, []):
            if block.size <= remaining_bytes:
                shards[shard].append(block)
                remaining_bytes -= block.size
            else:
                pending_by_file[file].append(block)

    excess_heap = [
        (sum(block.size for block in shard_blocks) - capacities[shard], shard)
        for shard, shard_blocks in enumerate(shards)
    ]
    heapq.heapify(excess_heap)
    unassigned_blocks = [
        block for file_blocks in pending_by_file.values() for block in file_blocks
    ]
    for block in sorted(unassigned_blocks, key=lambda block: -block.size):
        excess, shard = excess_heap[0]
        shards[shard].append(block)
        heapq.heapreplace(excess_heap, (excess + block.size, shard))
    return shards
