import math
from collections import Counter

import numpy as np
import pytest

from featureloom.llm.adaptive_scan import prune_pairs
from featureloom.llm.nearest_neighbours import (
    TASK_COMPONENTS,
    build_index,
    salt_probes,
    nearest_neighbours,
    rows_per_shard,
    search,
    prepare_vectors,
)
from featureloom.operators.sizing import create_literal_df
from tests.llm.corpus import table
from tests.llm.plain import exact_nearest_neighbours
from tests.support import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def test_recall_on_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 48))[rng.integers(30, size=3000)]
    points = (points + rng.normal(size=points.shape)) * rng.uniform(0.5, 2, (3000, 1))
    vectors = prepare_vectors(
        table(spark, list(enumerate(points.tolist())), EMBEDDINGS_SCHEMA)
    )
    index = build_index(vectors, sample_size=1000, shard_rows=500)
    actual = nearest_neighbours(index, vectors.filter("vec_id % 5 = 0"), 10).collect()
    expected = {
        (row[0], row[2])
        for row in exact_nearest_neighbours(points, range(0, 3000, 5), 10)
    }
    assert len(actual) == len(expected) and index.layout.sizes.sum() == 3000
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.93 * len(
        expected
    )
    assert all(
        math.isclose(r.score, points[r.query_id] @ points[r.vec_id]) for r in actual
    )


def test_exhaustive_search_is_exact_with_many_duplicate_vectors(
    spark, without_broadcasts
):
    points = np.random.default_rng(1).integers(-3, 4, (600, 40)).astype(float)
    points[::3] = points[0]
    vectors = prepare_vectors(
        table(spark, list(enumerate(points.tolist())), EMBEDDINGS_SCHEMA)
    )
    index = build_index(vectors, shard_rows=50)
    assert index.layout.n_parts.max() >= 4
    actual = search(
        index, vectors.filter("vec_id % 20 = 0"), 7, 1000, math.inf, block_queries=8
    )
    assert_same_rows(
        actual.collect(), exact_nearest_neighbours(points, range(0, 600, 20), 7)
    )


def test_salting_replicates_each_shard_by_its_query_count(spark):
    probe_rows = [
        (n, shard) for shard, count in enumerate([1000, 30, 0]) for n in range(count)
    ]
    probes, slices = salt_probes(
        create_literal_df(spark, probe_rows, "vec_id long, shard long"),
        spark.range(3).toDF("shard"),
        100,
    )
    sizes = Counter((row.shard, row.block) for row in probes.collect())
    assert (
        sorted(slices.collect())
        == sorted(sizes)
        == [*((0, n) for n in range(10)), (1, 0)]
    )
    assert sizes.total() == len(probe_rows) and max(sizes.values()) < 150


def test_shard_size_grows_with_row_count_up_to_task_limit():
    sizes = [rows_per_shard(10**power, 64) for power in range(12)]
    assert (
        sizes == sorted(sizes)
        and sizes[0] < sizes[5] < sizes[-1] == TASK_COMPONENTS // 64
    )
    assert rows_per_shard(10**11, 4096) * 4096 == TASK_COMPONENTS


@pytest.mark.parametrize(("precision", "scale"), [(np.float32, 1), (np.float64, 1e60)])
def test_index_stores_vectors_in_narrowest_lossless_dtype(spark, precision, scale):
    points = (np.random.default_rng(3).normal(size=(1500, 8)) * scale).astype(precision)
    vectors = prepare_vectors(
        table(spark, list(enumerate(points.tolist())), EMBEDDINGS_SCHEMA)
    )
    index = build_index(vectors)
    assert sum(len(row.vectors) for row in index.slices.collect()) == points.nbytes
    actual = search(index, vectors, 3, 1000, math.inf).collect()
    assert_same_rows(
        actual, exact_nearest_neighbours(points.astype(float), range(1500), 3)
    )


def test_distant_vectors_are_pruned_before_last_block():
    points = (
        np.random.default_rng(2).normal(size=(500, 128)).astype(np.float32) / 128**0.5
    )
    exact_distances = ((points - points[0]) ** 2).sum(axis=1)
    candidate_mask, partial_distances = prune_pairs(
        points[:1], np.hsplit(points, 8), np.array([0.4]), 2.1
    )
    assert np.flatnonzero(candidate_mask).tolist() == [0]
    assert np.median(partial_distances[0, 1:] / exact_distances[1:]) < 0.3


@pytest.mark.parametrize("n_usable", [0, 1, 3])
def test_invalid_vectors_are_excluded(spark, n_usable):
    points = np.array([[1.0, 0.0], [-2.0, 1.0], [-2.0, 5.0]])[:n_usable]
    rows = list(enumerate(points.tolist())) * 2
    rows += [(5, None), (6, []), (7, [0.0, -0.0]), (8, [1.0, None]), (None, [1.0, 1.0])]
    rows += [
        (9, [math.nan, 1.0]),
        (10, [1.0, -math.inf]),
        *[(11, [1.0] * 3)] * bool(n_usable),
    ]
    vectors = prepare_vectors(table(spark, rows, EMBEDDINGS_SCHEMA))
    actual = nearest_neighbours(build_index(vectors), vectors, 20).collect()
    assert_same_rows(actual, exact_nearest_neighbours(points, range(n_usable), 20))
