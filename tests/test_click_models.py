import logging
from statistics import fmean

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, lit, spark_partition_id

from featureloom.models import click_tuning
from featureloom.models.click_tuning import walk_forward_validate
from featureloom.models.clicks import fit_click_forest, fit_click_model, score_clicks
from featureloom.models.logistic import (
    ConvergenceError,
    fit_dense_logistic,
    fit_sparse_logistic,
)
from featureloom.plans.clicks import modelling
from featureloom.plans.clicks.profiles import ad_impressions
from featureloom.sources.click_log import CATEGORICAL_FEATURES, INTEGER_FEATURES
from tests.support import (
    assert_same_rows,
    group_by_key,
    mean_log_loss,
    pairwise_auc,
    run_query,
    write_warehouse,
)


def split_labels(warehouse):
    rows = run_query(
        warehouse, "SELECT log_pos, clicked FROM ad_impressions ORDER BY log_pos"
    )
    return rows[: len(rows) * 4 // 5], rows[len(rows) * 4 // 5 :]


@pytest.fixture
def rare_indicators(spark):
    """Return a DataFrame with a label, one dense feature and 30 sparse indicator features."""
    indicator_exprs = [f"int(id % 400 = {n}) AS x{n}" for n in range(30)]
    label_expr = "double(id * id % 7 < id % 4) AS label"
    return spark.range(2000).selectExpr(label_expr, "id % 4 AS x", *indicator_exprs)


def test_saved_logistic_model_predicts_holdout_rows(
    spark, medium_warehouse, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "featureloom")
    impressions = ad_impressions(spark, medium_warehouse)
    path = str(tmp_path / "model")
    scores = sorted(modelling.train_click_model(impressions, path).collect())
    training, holdout = split_labels(medium_warehouse)
    assert [row[:2] for row in scores] == holdout

    scored = [row[1:] for row in scores]
    base_rate = fmean(label for _, label in training)
    assert pairwise_auc(scored) >= 0.68
    assert mean_log_loss(scored) < mean_log_loss(
        (label, base_rate) for label, _ in scored
    )
    assert caplog.records[-1].args == pytest.approx(
        (pairwise_auc(scored), mean_log_loss(scored))
    )

    holdout_df = impressions.filter(col("log_pos") >= holdout[0][0])
    assert_same_rows(
        score_clicks(PipelineModel.load(path), holdout_df).collect(), scores
    )


def test_random_forest_predicts_holdout_rows(spark, medium_warehouse):
    scores = sorted(modelling.click_forest(spark, medium_warehouse).collect())
    assert [row[:2] for row in scores] == split_labels(medium_warehouse)[1]
    assert pairwise_auc(row[1:] for row in scores) >= 0.63


def test_random_forest_is_independent_of_cluster_size(spark, configure, monkeypatch):
    def fit_and_score(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        configure({"spark.sql.shuffle.partitions": cores})
        impressions = spark.range(0, 45_000, 1, cores).selectExpr(
            "id AS log_pos",
            "int(pmod(hash(id), 9) < id % 5) AS clicked",
            *[f"id % {5 + n} AS {name}" for n, name in enumerate(INTEGER_FEATURES)],
            *[
                f"string(id % {2 + n}) AS {name}"
                for n, name in enumerate(CATEGORICAL_FEATURES)
            ],
        )
        model = fit_click_forest(impressions)
        return sorted(
            score_clicks(model, impressions.filter("log_pos < 500")).collect()
        )

    assert fit_and_score(2) == fit_and_score(7)


def test_sampling_correction_improves_calibration(spark, medium_warehouse):
    report = sorted(modelling.click_calibration(spark, medium_warehouse).collect())
    _, holdout = split_labels(medium_warehouse)
    assert [row[:2] for row in report] == [
        (n, len(holdout) // 10) for n in range(1, 11)
    ]
    assert sum(row.n_clicks for row in report) == sum(label for _, label in holdout)
    click_rate, raw, corrected = np.array([row[3:] for row in report]).T
    assert (np.diff(raw) >= 0).all() and (np.diff(corrected) >= 0).all()
    assert abs(corrected - click_rate).mean() <= abs(raw - click_rate).mean() / 2
    assert click_rate[-1] >= 2 * click_rate[0]


def test_calibration_requires_both_classes(spark, empty_warehouse):
    assert modelling.click_calibration(spark, empty_warehouse).isEmpty()


@pytest.mark.parametrize("job", [modelling.click_prediction, modelling.click_forest])
def test_scores_ignore_row_order_and_holdout_labels(
    spark, awkward_warehouse, tmp_path, job
):
    holdout = dict(split_labels(awkward_warehouse)[1])
    modified_rows = [
        (position, 1 - clicked if position in holdout else clicked, *features)
        for position, clicked, *features in run_query(
            awkward_warehouse, "FROM ad_impressions"
        )[::-1]
    ]
    original_scores, modified_scores = (
        dict(job(spark, warehouse).drop("clicked").collect())
        for warehouse in (
            awkward_warehouse,
            write_warehouse(tmp_path, ad_impressions=modified_rows),
        )
    )
    assert (
        original_scores == modified_scores and original_scores.keys() == holdout.keys()
    )
    assert all(0 < probability < 1 for probability in original_scores.values())


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_never_predicts_exactly_zero_or_one(
    spark, awkward_warehouse, label
):
    impressions = ad_impressions(spark, awkward_warehouse).withColumn(
        "clicked", lit(label)
    )
    scores = score_clicks(
        fit_click_model(impressions, n_slots=64), impressions
    ).collect()
    assert all(
        0 < row.probability < 1 and round(row.probability) == label for row in scores
    )


def test_sparse_fit_with_anchor_row_matches_dense_fit(rare_indicators):
    feature_cols = rare_indicators.columns[1:]
    expected = fit_dense_logistic(
        rare_indicators, list(map(col, feature_cols)), col("label"), 0.01
    )
    examples = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        rare_indicators
    )
    model = fit_sparse_logistic(examples, 2000, len(feature_cols), 0.01)
    np.testing.assert_allclose(
        [model.intercept, *model.coefficients], expected, atol=1e-3
    )
    assert model.summary.totalIterations < 15


def test_dense_fit_raises_convergence_error_at_max_iterations(rare_indicators):
    with pytest.raises(ConvergenceError):
        fit_dense_logistic(
            rare_indicators, [col("x")], col("label"), 0.01, max_iterations=2
        )


@pytest.mark.parametrize("tables", ["medium_warehouse", "awkward_warehouse"])
def test_loss_gradient_is_zero_at_fitted_odds_ratios(spark, request, tables):
    warehouse = request.getfixturevalue(tables)
    odds_ratios = dict(modelling.click_logistic_fit(spark, warehouse).collect())
    weights = np.log([odds_ratios[name] for name in ["intercept", *INTEGER_FEATURES]])
    log_exprs = ", ".join(f"ln(1 + greatest({name}, 0))" for name in INTEGER_FEATURES)
    data = np.array(
        run_query(warehouse, f"SELECT clicked, 1, {log_exprs} FROM ad_impressions")
    )
    labels, design = data[:, 0], data[:, 1:]
    gradient = design.T @ (1 / (1 + np.exp(-design @ weights)) - labels) / len(labels)
    np.testing.assert_allclose(
        gradient + 0.01 * np.append(0, weights[1:]), 0, atol=1e-10
    )


def test_odds_ratios_require_both_classes(spark, awkward_warehouse, tmp_path):
    clicks = run_query(awkward_warehouse, "FROM ad_impressions WHERE clicked = 1")
    warehouse = write_warehouse(tmp_path, ad_impressions=clicks)
    assert modelling.click_logistic_fit(spark, warehouse).isEmpty()


def test_walk_forward_selects_lowest_mean_log_loss(spark, medium_warehouse):
    report = sorted(modelling.click_model_tuning(spark, medium_warehouse).collect())
    assert [row[:4] for row in report] == [
        (power, slice_no, 2000 * slice_no, 2000)
        for power in (-3, -2, -1)
        for slice_no in range(1, 5)
    ]
    losses = group_by_key((row.penalty_power, row.log_loss) for row in report)
    best_power = min(losses, key=lambda power: fmean(losses[power]))
    assert all(row.is_best == (row.penalty_power == best_power) for row in report)
    assert next(row.auc for row in report if row.is_best and row.slice_no == 4) >= 0.68


def test_walk_forward_selects_strongest_penalty_without_metrics(
    spark, awkward_warehouse
):
    impressions = ad_impressions(spark, awkward_warehouse).orderBy("log_pos").limit(3)
    report = walk_forward_validate(impressions, [-2, -1], n_slices=5, n_slots=64)
    assert sorted(report.filter("is_best").collect()) == [
        (-1, slice_no, n_train, n_test, None, None, True)
        for slice_no, n_train, n_test in [(1, 1, 1), (2, 2, 0), (3, 2, 1), (4, 3, 0)]
    ]


def test_walk_forward_fit_reads_only_earlier_slices(
    spark, small_warehouse, monkeypatch
):
    partition_sizes = {}

    def spy_fit(examples, n_rows, *args):
        partition_counts = examples.groupBy(spark_partition_id()).count().collect()
        partition_sizes[n_rows] = [n_examples for _, n_examples in partition_counts]
        return fit_sparse_logistic(examples, n_rows, *args)

    monkeypatch.setattr(click_tuning, "fit_sparse_logistic", spy_fit)
    impressions = ad_impressions(spark, small_warehouse).orderBy("log_pos").limit(300)
    walk_forward_validate(impressions, [-1], n_slices=3, n_slots=64)
    assert partition_sizes == {100: [100], 200: [100, 100]}
