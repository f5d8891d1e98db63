import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, spark_partition_id, zeroifnull

from featureloom.operators.chi_square import rank_features
from featureloom.operators.correlation import pairwise_pearson, principal_axes
from featureloom.operators.indexing import apply_index, build_frequency_index
from featureloom.operators.metrics import compute_roc_auc, count_labels_by_score
from featureloom.operators.ordering import RankedColumn, with_running_totals
from featureloom.operators.profile import compute_histograms
from featureloom.operators.sampling import split_by_position, subsample_classes
from featureloom.operators.sizing import collect_bounded, create_literal_df
from featureloom.operators.tags import join_tags
from featureloom.operators.terms import count_terms
from featureloom.plans.clicks import profiles
from featureloom.plans.posts.sql import POST_TFIDF
from featureloom.plans.posts.terms import hashed_tfidf
from featureloom.sources.click_log import CATEGORICAL_FEATURES, INTEGER_FEATURES
from featureloom.sources.tables import SCHEMAS
from featureloom.workspace import materialize
from tests.support import assert_same_rows, group_by_key, run_query, write_warehouse


@pytest.fixture(params=["medium_warehouse", "awkward_warehouse", "empty_warehouse"])
def warehouse(request):
    return request.getfixturevalue(request.param)


def get_non_null_values(warehouse, feature):
    rows = run_query(
        warehouse, f"SELECT {feature} FROM ad_impressions WHERE {feature} IS NOT NULL"
    )
    return [value for (value,) in rows]


def test_running_totals_span_range_partitions_of_skewed_group(spark, like_a_cluster):
    rows = [("hot" if n % 10 else f"g{n % 30}", n, n % 7) for n in range(3000)]
    df = create_literal_df(spark, rows, "name string, n int, amount int")
    expected = []
    for group_rows in group_by_key((row[0], row) for row in reversed(rows)).values():
        totals = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, n + 1, totals[n], totals[-1]) for n, row in enumerate(group_rows)
        ]
    actual_df = with_running_totals(df, [desc("n")], ["amount"], by=["name"])
    assert_same_rows(actual_df.collect(), expected)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.integers(-(2**63), 2**63 - 1) | st.integers(-9, 9), min_size=1, max_size=40
    )
)
def test_order_statistics_match_sorted_values(spark, values):
    column = RankedColumn(
        create_literal_df(spark, [(value,) for value in values], "v long"), "v"
    )
    assert column.values_at(range(len(values))) == dict(enumerate(sorted(values)))


@pytest.mark.parametrize(
    ("n_rows", "n_early"), [(0, 0), (1, 0), (2, 1), (5, 4), (99_999, 79_999)]
)
def test_split_by_position_selects_exact_fraction(spark, n_rows, n_early):
    df = spark.range(n_rows).selectExpr("id", "id * id - 50 AS position")
    train_df = df.filter(split_by_position(df, "position", Fraction(4, 5))[0])
    assert train_df.agg(F.count("*"), zeroifnull(F.max("id") + 1)).first() == (
        n_early,
        n_early,
    )


@pytest.mark.parametrize("broadcast_entries", [0, 7, 1000])
def test_apply_index_is_independent_of_broadcast_limit(spark, broadcast_entries):
    rng = random.Random(1)
    rows = [
        (n, rng.choice([None, "x"]), str(int(rng.paretovariate(0.5))))
        for n in range(300)
    ]
    df = create_literal_df(spark, rows + rows[-5:], "id long, few string, many string")
    index_df = materialize(
        build_frequency_index(df.filter("id < 200"), ["few", "many"]), "test"
    )

    def get_index(col_idx, value):
        counts = Counter(row[col_idx] or "" for row in rows[:200])
        return [
            *sorted(counts, key=lambda category: (-counts[category], category)),
            value,
        ].index(value)

    output_cols = {"few": "few", "many": "code"}
    actual_df = apply_index(df, index_df, output_cols, ["id"], broadcast_entries)
    expected = [
        (n, get_index(1, few or ""), many, get_index(2, many))
        for n, few, many in rows + rows[-5:]
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_join_tags_splits_heavily_tagged_post_across_partitions(spark):
    terms_df = spark.range(600).selectExpr(
        "if(id < 500, 0, id) AS post_id", "id AS term"
    )
    tags_df = spark.range(550).filter("id < 100 OR id >= 500")
    tags_df = tags_df.selectExpr("if(id < 500, 0, id) AS post_id", "id % 90 AS tag")
    joined = (
        join_tags(terms_df, tags_df).withColumn("task", spark_partition_id()).collect()
    )
    assert_same_rows(
        [row[:3] for row in joined], terms_df.join(tags_df, "post_id").collect()
    )
    assert max(Counter(row.task for row in joined).values()) < len(joined) / 4


def test_join_tags_splits_duplicate_posts_across_partitions(spark):
    posts_df = spark.range(403).selectExpr(
        "if(id < 400, 0, id) AS post_id", "'same' AS title"
    )
    tags_df = posts_df.selectExpr("post_id", "explode(array('a', 'b', 'c')) AS tag")
    joined_df = join_tags(posts_df, tags_df).withColumn("task", spark_partition_id())
    counts = joined_df.groupBy(joined_df.columns).count().collect()
    row_counts, partition_sizes = Counter(), Counter()
    for *row, partition_id, count in counts:
        row_counts[tuple(row)] += count
        partition_sizes[partition_id] += count
    expected = {0: 400 * 400, 400: 1, 401: 1, 402: 1}
    assert row_counts == {
        (post_id, "same", tag): n for post_id, n in expected.items() for tag in "abc"
    }
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_long_categories_are_indexed_without_being_broadcast(spark):
    df = create_literal_df(
        spark, list(enumerate(["x" * 99, "x" * 99, "y"])), "id int, value string"
    )
    index_df = materialize(build_frequency_index(df, ["value"]), "dictionary")
    actual_df = apply_index(df, index_df, {"value": "value"}, ["id"])
    assert sorted(actual_df.collect()) == [(0, 0), (1, 0), (2, 1)]


def test_count_terms_aggregates_distinct_rows_per_post(spark):
    edits = [(1, f"edit{n % 300} shared", None, None) for n in range(900)]
    duplicates = [(2, "shared", "shared", None)] * 2
    posts_df = create_literal_df(spark, edits + duplicates, SCHEMAS["forum_posts"])
    expected = [(1, f"edit{n}", 1) for n in range(300)] + [
        (1, "shared", 300),
        (2, "shared", 2),
    ]
    assert_same_rows(count_terms(posts_df, []).collect(), expected)


def test_chi_square_matches_mllib_for_three_classes(spark):
    df = spark.range(200).selectExpr(
        "id % 3 AS label", "id * id % 7 AS a", "id div 19 AS b"
    )
    vectors_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        df
    )
    expected = ChiSquareTest.test(vectors_df, "features", "label").first()
    actual = rank_features(df, ["a", "b"], "label").orderBy("feature").collect()
    assert [row.statistic for row in actual] == pytest.approx(list(expected.statistics))
    assert [row.p_value for row in actual] == pytest.approx(list(expected.pValues))
    assert [row.dof for row in actual] == expected.degreesOfFreedom


def test_stronger_feature_ranks_higher_when_p_values_underflow(spark):
    df = spark.range(10_000).selectExpr(
        "id % 2 AS label",
        "if(id % 5 = 0, label, 2) AS weak",
        "label AS strong",
        "1 - label AS twin",
    )
    ranked = (
        rank_features(df, ["weak", "twin", "strong"], "label")
        .orderBy("place")
        .collect()
    )
    assert [row.feature for row in ranked] == ["twin", "strong", "weak"]
    assert {row.p_value for row in ranked} == {0}


def test_roc_auc_matches_mllib(spark, like_a_cluster):
    df = spark.range(5000).selectExpr(
        "int(id * id % 11 < 4) AS label", "double(id % 33) AS raw"
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="raw", numBins=0
    ).evaluate(df)
    assert compute_roc_auc(
        count_labels_by_score(df, "raw", "label")
    ).first().auc == pytest.approx(expected)


def test_histogram_of_constant_has_one_bin_with_null_density(spark):
    scales = {"constant": lit(3), "unknown": lit(None)}
    assert compute_histograms(spark.range(4), scales, 5).collect() == [
        ("constant", 0, 3.0, 3.0, 4, None)
    ]


@pytest.mark.parametrize("offset", [0, 10**12, 2**62])
def test_correlation_ignores_a_constant_offset(spark, offset):
    df = spark.range(1000).selectExpr(
        f"id % 17 + {offset} AS a", "id % 17 + id % 5 AS b"
    )
    ids = np.arange(1000)
    expected = np.corrcoef(ids % 17, ids % 17 + ids % 5)[0, 1]
    actual = pairwise_pearson(df, ["a", "b"]).first().correlation
    assert actual == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize(
    ("covariance", "axes"),
    [
        ([[2, 0], [0, 2]], [[1, 0], [0, 1]]),
        ([[0, 0], [0, 0]], [[1, 0], [0, 1]]),
        ([[1, 0], [0, 2]], [[0, 1], [1, 0]]),
        ([[9, -12], [-12, 16]], [[0.6, -0.8], [0.8, 0.6]]),
    ],
)
def test_principal_axes_have_deterministic_order_and_sign(covariance, axes):
    np.testing.assert_allclose(
        principal_axes(np.array(covariance, dtype=float)), axes, atol=1e-12
    )


def test_subsample_matches_rates_regardless_of_partitioning(spark):
    df = spark.range(40_000).selectExpr("id", "int(id % 4 = 0) AS label")
    sample = subsample_classes(df, "id", "label", 0.5, 0.1).collect()
    repartitioned_sample = subsample_classes(
        df.repartition(3), "id", "label", 0.5, 0.1
    ).collect()
    assert_same_rows(repartitioned_sample, sample)
    group_counts = Counter((row.id < 20_000, row.label, row.weight) for row in sample)
    assert len(group_counts) == 4
    for (_, label, weight), count in group_counts.items():
        n, rate = (5_000, 0.5) if label else (15_000, 0.1)
        assert weight == 1 / rate
        assert abs(count - n * rate) < 5 * math.sqrt(n * rate * (1 - rate))


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")


def test_approx_distinct_counts_are_within_tolerance(spark, warehouse):
    actual = profiles.click_distinct_approx(spark, warehouse).collect()
    assert [row.feature for row in actual] == list(CATEGORICAL_FEATURES)
    for row in actual:
        values = get_non_null_values(warehouse, row.feature)
        assert row.n_present == len(values)
        assert abs(row.n_distinct - len(set(values))) <= 0.05 * len(set(values))


def test_approx_distinct_counts_ignore_row_order_and_duplicates(
    spark, medium_warehouse, tmp_path
):
    rows = run_query(medium_warehouse, "FROM ad_impressions")
    duplicated_warehouse = write_warehouse(tmp_path, ad_impressions=rows[::-1] + rows)
    expected, actual = (
        profiles.click_distinct_approx(spark, path).drop("n_present").collect()
        for path in (medium_warehouse, duplicated_warehouse)
    )
    assert expected == actual


def test_deciles_are_observed_values_within_rank_tolerance(spark, warehouse):
    actual = profiles.click_quantile_splits(spark, warehouse).collect()
    assert [row[:2] for row in actual] == [
        (name, n) for name in INTEGER_FEATURES for n in range(1, 10)
    ]
    columns = {
        name: np.array(get_non_null_values(warehouse, name))
        for name in INTEGER_FEATURES
    }
    for feature, decile, n, split in actual:
        values = columns[feature]
        assert n == len(values)
        if n == 0:
            assert split is None
        else:
            assert split in values
            assert (values < split).sum() <= (decile / 10 + 0.001) * n + 1
            assert (values <= split).sum() >= (decile / 10 - 0.001) * n - 1


def test_reports_frequent_categories_and_excludes_rare_ones(spark, warehouse):
    [(n,)] = run_query(warehouse, "SELECT count(*) FROM ad_impressions")
    counts = Counter(
        (name, value)
        for name in CATEGORICAL_FEATURES
        for value in get_non_null_values(warehouse, name)
    )
    report = profiles.click_frequent_categories(spark, warehouse).collect()
    estimates = {row[:2]: row.n_estimate for row in report}
    assert {key for key, count in counts.items() if count >= 0.01 * n} <= set(estimates)
    for key, estimate in estimates.items():
        assert counts[key] >= 0.005 * n >= abs(estimate - counts[key])


def test_hashed_tfidf_preserves_term_counts(spark, warehouse):
    counts = group_by_key(
        (post_id, tf) for post_id, _, tf, _ in run_query(warehouse, POST_TFIDF)
    )
    vectors = hashed_tfidf(spark, warehouse).collect()
    post_ids = run_query(warehouse, "SELECT DISTINCT post_id FROM forum_posts")
    assert_same_rows([row[:1] for row in vectors], post_ids)
    doc_freq = Counter(slot for row in vectors for slot in row.slots)
    assert doc_freq.total() >= 0.98 * sum(map(len, counts.values()))
    assert all(0 <= slot < 2**18 for slot in doc_freq)
    for row in vectors:
        assert row.slots == sorted(set(row.slots))
        assert row.n_tokens == sum(row.counts) == sum(counts.get(row.post_id, []))
        idf = [
            math.log((len(vectors) + 1) / (doc_freq[slot] + 1)) for slot in row.slots
        ]
        assert row.weights == pytest.approx(list(np.multiply(row.counts, idf)))
