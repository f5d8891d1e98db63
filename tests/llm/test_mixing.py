import re
from collections import Counter

import pytest

from featureloom.llm.mixing import (
    round_robin_weights,
    mix_sources,
    weights_by_source,
    plan_mix,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, prose, table
from tests.llm.plain import word_count
from tests.support import group_by_key, get_executed_plan

SOURCES = ["hot"] * 6 + ["a", "B", "é", "😀", "\uffee", None]
ROWS = [
    (n, prose(n, n % 53), SOURCES[n % 12]) for n in range(1200)
] + EDGE_CASE_DOCUMENTS
ROWS += [(5000, prose(0, 20_000), "hot"), (5001, " ", "wordless")]


def compute_capped_targets(sizes, weights, epochs, max_epochs):
    targets, remaining_budget = {}, epochs * sum(sizes.values())
    while unassigned := [source for source in sizes if source not in targets]:
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, unassigned))
            for source in unassigned
        }
        capped = {
            s: max_epochs * sizes[s]
            for s in unassigned
            if allocations[s] > max_epochs * sizes[s]
        }
        targets |= capped or allocations
        remaining_budget -= sum(capped.values())
    return targets


@pytest.mark.parametrize("epochs", [0.3, 1.5, 3])
def test_sampled_source_sizes_approximate_capped_targets(spark, epochs):
    plan = plan_mix(
        table(spark, ROWS), round_robin_weights([3, 1, 2]), epochs, 2
    ).collect()
    word_counts = group_by_key((source, word_count(text)) for _, text, source in ROWS)
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: [3, 1, 2][n % 3] for n, source in enumerate(sorted_sources)}
    sizes = {source: sum(counts) for source, counts in word_counts.items()}
    targets = compute_capped_targets(sizes, weights, epochs, 2)
    assert sum(row.n_rows for row in plan) == len(ROWS)
    for source, rows in group_by_key((row.source, row) for row in plan).items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(targets[source]) for row in rows)
        sampling_rate = targets[source] / max(sizes[source], 1)
        assert all(abs(row.copies - sampling_rate) < 1 for row in rows)
        sampled_size = sum(row.copies * row.size * row.n_rows for row in rows)
        assert abs(sampled_size - targets[source]) <= max(word_counts[source])


def test_mix_matches_plan_regardless_of_partitioning(spark, without_broadcasts):
    documents = table(spark, ROWS)
    mix_args = (round_robin_weights([3, 1, 2]), 1.5, 2)
    expected_counts = Counter()
    for row in plan_mix(documents, *mix_args).collect():
        expected_counts[row.doc_id] += row.copies * row.n_rows
    mixed = mix_sources(documents.repartition(5, "text"), *mix_args)
    assert mixed.columns == documents.columns
    assert Counter(row.doc_id for row in mixed.collect()) == +expected_counts
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(mixed))


def test_excludes_sources_without_positive_weight(spark):
    mixed = mix_sources(table(spark, ROWS), weights_by_source({"B": 1, "é": -1}), 1, 2)
    assert Counter(row.source for row in mixed.collect()) == {"B": 200}


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(table(spark, []), round_robin_weights([1]), 1.5, 2).isEmpty()
