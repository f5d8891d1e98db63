import random
from collections import Counter
from itertools import permutations

import pytest

from featureloom.llm.flow import FlowNetwork
from featureloom.llm.resharding import plan_transfers, reshard
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, prose, table
from tests.support import group_by_key


def size(text):
    return len((text or "").encode()) + 1


def shard_sizes(rows, n_shards):
    slots_by_shard = group_by_key((row.shard, row.slot) for row in rows)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [
        sum(size(row.text) for row in rows if row.shard == n) for n in range(n_shards)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_flow_network_finds_min_cost_assignment(seed):
    rng, network = random.Random(seed), FlowNetwork()
    costs = [[rng.randrange(9) for _ in range(5)] for _ in range(5)]
    edges = [
        network.connect(i, 5 + j, 1, costs[i][j]) for i in range(5) for j in range(5)
    ]
    for n in range(5):
        network.connect("source", n, 1)
        network.connect(5 + n, "sink", 1)
    network.send("source", "sink")
    min_cost = min(
        sum(costs[i][j] for i, j in enumerate(order))
        for order in permutations(range(5))
    )
    assert (sum(e.flow for e in edges), sum(e.flow * e.cost for e in edges)) == (
        5,
        min_cost,
    )


@pytest.mark.parametrize("seed", range(20))
def test_transfer_plan_minimizes_bytes_moved(seed):
    rng = random.Random(seed)
    file_sizes = {name: rng.randrange(100) for name in "abcde"}
    capacities = [rng.randrange(60) for _ in range(3)]
    capacities.append(max(sum(file_sizes.values()) - sum(capacities), 0))
    transfers = plan_transfers(file_sizes, capacities)
    max_unmoved_bytes = max(
        sum(map(min, sizes, capacities))
        for sizes in permutations(file_sizes.values(), 4)
    )
    assert (
        sum(t.size for t in transfers if t.moved)
        == sum(file_sizes.values()) - max_unmoved_bytes
    )
    assert all(
        sum(t.size for t in transfers if t.file == name) == file_sizes[name]
        for name in file_sizes
    )
    assert all(
        sum(t.size for t in transfers if t.shard == n) <= capacities[n]
        for n in range(4)
    )


def test_only_files_with_moved_rows_are_rewritten(spark, tmp_path):
    for file_index, n_rows in enumerate([300, 60, 40]):
        rows = [
            (1000 * file_index + n, "x" * 9, str(file_index)) for n in range(n_rows)
        ]
        table(spark, rows).coalesce(1).write.parquet(
            str(tmp_path / "old"), mode="append"
        )
    documents = spark.read.parquet(str(tmp_path / "old"))
    rows = reshard(documents, [1, 1, 1, 1], str(tmp_path / "new")).collect()
    assert shard_sizes(rows, 4) == [1000] * 4
    assert Counter(row.source for row in rows if row.moved) == {"0": 200}
    rewritten = spark.read.parquet(str(tmp_path / "new/rewritten"))
    assert Counter(row.source for row in rewritten.collect()) == {"0": 300}
    assert documents.count() == 400
    with pytest.raises(FileExistsError):
        reshard(documents, [1], str(tmp_path / "new"))
    filtered_rows = reshard(
        documents.filter("doc_id % 2 = 0"), [3, 0, 1], str(tmp_path / "some")
    ).collect()
    assert shard_sizes(filtered_rows, 3) == [1500, 0, 500]


def test_assigns_slots_to_edge_case_and_duplicate_rows(
    spark, tmp_path, without_broadcasts
):
    rows = [(n, prose(n, n % 90), "a") for n in range(300)] + [
        (7, "same " * 40, "b")
    ] * 300
    rows += [*EDGE_CASE_DOCUMENTS, (8, prose(0, 1500), "b")]
    actual = reshard(table(spark, rows), [1] * 8, str(tmp_path / "new")).collect()
    assert Counter(row[:3] for row in actual) == Counter(rows)
    assert {row.file for row in actual} == {"extra"}
    sizes = shard_sizes(actual, 8)
    assert max(sizes) - min(sizes) <= 0.02 * max(sizes)


def test_empty_table_has_empty_shards(spark, tmp_path):
    assert reshard(table(spark, []), [1, 1], str(tmp_path / "new")).isEmpty()
