import json
from itertools import product
from statistics import fmean, stdev

import pytest
from pyspark.ml.functions import array_to_vector

from featureloom.models import fold_study
from featureloom.models.cell_forests import ForestModel, fit_forests
from featureloom.models.fold_study import ALL_ROWS, FitRequest
from featureloom.models.survival_tuning import CrossValidation, candidate_grid
from featureloom.operators.metrics import merge_score_counts
from featureloom.operators.sizing import create_literal_df
from featureloom.plans.passengers.classification import FULL_GRID
from featureloom.plans.passengers.features import build_passenger_study

CELL_SCHEMA = (
    "model int, n_trees int, max_depth int, seed long, ordered array<boolean>, "
    "point array<double>, n_positive long, n_negative long"
)


def predict_probabilities(spark, trees, points):
    df = create_literal_df(spark, [(point,) for point in points], "point array<double>")
    df = df.withColumn("features", array_to_vector(df.point))
    predictions = ForestModel(trees=trees, maxDepth=3).transform(df)
    return [row.probability for row in predictions.orderBy("point").collect()]


def test_tree_variance_matches_row_level_bootstrap(spark):
    n = 10**9
    cells = create_literal_df(
        spark, [(0, 400, 0, 7, [False], [0.0], n // 5, 4 * n // 5)], CELL_SCHEMA
    )
    rates = [root["rate"] for [root] in json.loads(fit_forests(cells)[0])]
    standard_error = (0.2 * 0.8 / n) ** 0.5
    assert len(rates) == 400
    assert fmean(rates) == pytest.approx(0.2, abs=standard_error / 5)
    assert stdev(rates) == pytest.approx(standard_error, rel=0.15)


def test_each_forest_selects_best_gini_splits_up_to_its_max_depth(spark):
    positive_tenths, n = [1, 9, 2, 7], 10**12
    rows = [
        (model, 3, depth, 7, [ordered], [float(value)], tenths * n, (10 - tenths) * n)
        for model, (depth, ordered) in enumerate(product([1, 3], [False, True]))
        for value, tenths in enumerate(positive_tenths)
    ]
    forests = fit_forests(create_literal_df(spark, rows, CELL_SCHEMA))
    # The last value does not appear in the training data.
    points = [[float(value)] for value in range(5)]
    assert [
        predict_probabilities(spark, forests[model], points) for model in range(4)
    ] == [
        pytest.approx([0.15, 0.8, 0.15, 0.8, 0.8], abs=1e-5),
        pytest.approx([0.1, 0.6, 0.6, 0.6, 0.6], abs=1e-5),
        pytest.approx([0.1, 0.9, 0.2, 0.7, 0.9], abs=1e-5),
        pytest.approx([0.1, 0.9, 0.2, 0.7, 0.7], abs=1e-5),
    ]


def test_grid_search_shares_spark_jobs_across_forests(spark, small_warehouse):
    study = build_passenger_study(spark, small_warehouse, n_folds=0)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "grid-of-forests")
    try:
        fits = study.fit_all(
            [FitRequest(ALL_ROWS, *candidate) for candidate in FULL_GRID]
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0 < len(sc.statusTracker().getJobIdsForGroup("grid-of-forests")) < 3 * len(fits)
    )
    tree_counts = [len(json.loads(fit.trees.getOrDefault("trees"))) for fit in fits]
    assert tree_counts == [candidate.settings.n_trees for candidate in FULL_GRID]


def test_batched_forest_scoring_matches_individual_scoring(
    spark, small_warehouse, monkeypatch
):
    study = build_passenger_study(spark, small_warehouse, n_folds=2)
    calls = []
    score_forests = study.score_forests

    def score_forests_spy(fits):
        calls.append((fits, score_forests(fits)))
        return calls[-1][1]

    monkeypatch.setattr(study, "score_forests", score_forests_spy)
    monkeypatch.setattr(fold_study, "CELLS_PER_BLOCK", 50)
    CrossValidation.run(study, candidate_grid([3], depths=[1, 2], forest_sizes=[3]))
    [(fits, scores)] = calls
    batched_counts = merge_score_counts(scores, ["model"]).collect()
    assert len(fits) == 4
    for model_id, fit in fits.items():
        predictions = fit.trees.transform(fit.slicer.transform(fit.trial.test_cells))
        expected = merge_score_counts(
            predictions.withColumnRenamed("probability", "score")
        ).collect()
        assert sorted(
            row[1:] for row in batched_counts if row.model == model_id
        ) == sorted(expected)
