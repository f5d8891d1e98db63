import logging
import math
from collections import Counter
from itertools import combinations
from statistics import fmean

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from featureloom.models.fold_study import (
    ALL_ROWS,
    FitRequest,
    FoldStudy,
    distribute_cells,
)
from featureloom.models.passenger_features import (
    FEATURES,
    TITLE_CODES,
    FeatureSettings,
    PassengerPreparer,
)
from featureloom.models.stages import ImputerModel, MeanImputer
from featureloom.models.survival import (
    fit_survival_model,
    predict_survival,
    score_passengers,
    selected_features,
    build_survival_pipeline,
)
from featureloom.models.survival_tuning import (
    CrossValidation,
    candidate_grid,
    compare_age_policies,
    tune_model,
)
from featureloom.models.trees import SINGLE_TREE, TreeSettings
from featureloom.operators.sizing import create_literal_df
from featureloom.plans.passengers import classification, sql
from featureloom.plans.passengers.features import (
    build_passenger_study,
    read_training_passengers,
)
from featureloom.plans.passengers.files import scan_labeled_csv, scan_unlabeled_csv
from featureloom.plans.passengers.profiles import title_group_audit
from featureloom.sources.tables import SCHEMAS, read_table
from tests.support import (
    assert_same_rows,
    group_by_key,
    pairwise_auc,
    run_query,
    write_warehouse,
)


@pytest.fixture(scope="module")
def study(spark, medium_warehouse):
    return build_passenger_study(spark, medium_warehouse, n_folds=3)


@pytest.fixture(scope="module")
def encoded(medium_warehouse):
    """Return (id, label, six features) per training and scoring row. Scoring labels are None."""
    rows = run_query(
        medium_warehouse,
        f"""
        SELECT passenger_id, if(source = 'labeled', survived, NULL), {", ".join(FEATURES)}
        FROM ({sql.ASSEMBLE_FEATURES})
        LEFT JOIN (SELECT DISTINCT #1, #2 FROM labeled_passengers) USING (passenger_id)""",
    )
    return [(row[0], row[1], row[2:]) for row in rows]


def make_passengers(spark, label_fn, count=60):
    """Create synthetic passengers with survival labels given by label_fn(passenger_id, sex)."""
    sexes = ["male" if n % 4 == 0 else "female" for n in range(count)]
    rows = [
        (
            n,
            int(label_fn(n, sex)),
            1 + n % 3,
            "A, Dr. B",
            sex,
            n % 7 * 9.0,
            0,
            0,
            "",
            8.0,
            "",
            "S",
        )
        for n, sex in enumerate(sexes)
    ]
    return create_literal_df(spark, rows, SCHEMAS["labeled_passengers"])


def sex_and_class_baseline_auc(encoded, is_held_out):
    labeled = [
        (key, label, features[0:3:2])
        for key, label, features in encoded
        if label is not None
    ]
    labels_by_group = group_by_key(
        (group, label) for key, label, group in labeled if not is_held_out(key)
    )
    return pairwise_auc(
        (label, fmean(labels_by_group.get(group, [0.4])))
        for key, label, group in labeled
        if is_held_out(key)
    )


def test_passenger_preparer_produces_expected_features(spark):
    rows = [
        (1, "Alder, Mr. Tom", 23.0, 7.5, "S"),
        (2, "Birch, Mrs. Ann", 43.0, 100.0, "C"),
        (3, "Dogwood, Prof. Ian", None, None, ""),
        (4, "Elm, the Countess. of (Ida)", 33.0, 0.0, None),
        (5, "Hazel, Ms. Joy", 18.0, 8.0, "Q"),
    ]
    schema = "id int, full_name string, age double, fare double, embarked string"
    df = create_literal_df(spark, rows, schema)
    prepared = PassengerPreparer().fit(df).transform(df)
    assert prepared.drop("full_name", "age", "title").orderBy("id").collect() == [
        (1, 7.5, "S", 5, 3, 0.87506, 0),
        (2, 100.0, "C", 3, 6, 2.0, 3),
        (3, 38.5, "S", 0, 0, 1.58546, 3),
        (4, 38.5, "S", 2, 4, 1.58546, 3),
        (5, 8.0, "Q", 3, 2, 0.90309, 1),
    ]


def test_imputer_fill_values_persist_across_save_and_load(spark, tmp_path):
    df = create_literal_df(spark, [(0.0,), (3.0,), (None,)], "x double")
    MeanImputer(inputCols=["x"], sentinel=None).fit(df).save(str(tmp_path / "fill"))
    imputed = ImputerModel.load(str(tmp_path / "fill")).transform(df)
    assert sorted(row.x for row in imputed.collect()) == [0.0, 1.5, 3.0]


def test_strict_title_audit_raises_on_unmapped_title(spark, awkward_warehouse):
    with pytest.raises(Exception, match="No code is listed"):
        title_group_audit(spark, awkward_warehouse, strict=True).collect()


@pytest.mark.parametrize("n_tasks", [1, 3, 20])
def test_distribute_cells_balances_rows_across_partitions(spark, n_tasks):
    schema = "cell string, n_positive long, n_negative long"
    distributed = distribute_cells(
        create_literal_df(spark, [("a", 1000, 0), ("b", 1, 7)], schema),
        ["cell"],
        n_tasks,
    )
    totals = distributed.groupBy("cell", "label").sum("n_rows")
    assert_same_rows(totals.collect(), [("a", 1.0, 1000), ("b", 1.0, 1), ("b", 0.0, 7)])
    counts_by_partition = group_by_key(
        distributed.select(spark_partition_id(), "n_rows").collect()
    )
    assert max(map(sum, counts_by_partition.values())) <= 1008 / n_tasks + 3


def test_large_forest_bootstraps_individual_rows_across_partitions(spark):
    passengers = make_passengers(
        spark, lambda n, sex: sex == "female" or n % 5 == 0, 20_000
    )
    study = FoldStudy(passengers, TITLE_CODES)
    [fit] = study.fit_all([FitRequest(ALL_ROWS, 1, TreeSettings())])
    examples = (
        fit.trial.examples(fit.slicer).select(spark_partition_id(), "weight").collect()
    )
    assert [weight for _, weight in examples] == [1.0] * 20_000
    assert max(Counter(partition_id for partition_id, _ in examples).values()) < 7_000
    scores = score_passengers(study.passenger_model(fit), passengers, "sex")
    probability_by_sex = dict(scores.select("sex", "probability").distinct().collect())
    assert probability_by_sex == pytest.approx({"female": 1.0, "male": 0.2}, abs=0.01)


def test_tree_fit_on_aggregated_rows_matches_tree_fit_on_all_rows(
    spark, medium_warehouse
):
    passengers = read_training_passengers(spark, medium_warehouse)
    settings = TreeSettings(SINGLE_TREE, 4)
    aggregated_model = fit_survival_model(passengers, k=4, settings=settings)
    estimator = settings.probability_estimator(
        featuresCol="selected", labelCol="survived"
    )
    reference_model = Pipeline(
        stages=[*build_survival_pipeline(k=4).getStages()[:-1], estimator]
    ).fit(passengers)
    assert selected_features(aggregated_model) == selected_features(reference_model)
    feature_attrs = (
        aggregated_model.transform(passengers)
        .schema["features"]
        .metadata["ml_attr"]["attrs"]
    )
    assert [attr["name"] for attr in feature_attrs["numeric"]] == ["title_code"]
    assert_same_rows(
        score_passengers(aggregated_model, passengers).collect(),
        score_passengers(reference_model, passengers).collect(),
    )


@pytest.mark.parametrize(
    ("job", "slack"),
    [
        (classification.random_forest, 0.02),
        (classification.decision_tree, 0.04),
        (classification.fit_stage_chain, 0.02),
    ],
)
def test_holdout_auc_meets_baseline_within_tolerance(
    spark, medium_warehouse, encoded, job, slack
):
    scores = job(spark, medium_warehouse).collect()
    held_out = {
        row[0]: row for row in encoded if row[1] is not None and row[0] % 5 == 0
    }
    assert sorted(row[:2] for row in scores) == sorted(
        row[:2] for row in held_out.values()
    )
    assert all(row.prediction == (row.probability > 0.5) for row in scores)
    scores_by_features = group_by_key(
        (held_out[row.passenger_id][2], row.probability) for row in scores
    )
    assert all(
        len(set(probabilities)) == 1 for probabilities in scores_by_features.values()
    )
    auc = pairwise_auc((row.survived, row.probability) for row in scores)
    assert auc >= sex_and_class_baseline_auc(encoded, lambda key: key % 5 == 0) - slack


def test_forest_is_independent_of_input_partitioning(spark, small_warehouse):
    passengers = read_training_passengers(spark, small_warehouse)
    original_scores, repartitioned_scores = (
        sorted(score_passengers(fit_survival_model(df), passengers).collect())
        for df in (passengers, passengers.repartition(5, "full_name"))
    )
    assert original_scores == repartitioned_scores


@pytest.mark.parametrize(
    "survives",
    [lambda n, sex: sex == "female", lambda n, sex: True, lambda n, sex: False],
)
def test_positive_class_is_survived_regardless_of_label_frequency(spark, survives):
    passengers = make_passengers(spark, survives)
    scores = score_passengers(
        fit_survival_model(passengers, k=2), passengers, "survived"
    )
    assert scores.filter("prediction <> survived").isEmpty()


def test_model_trained_on_single_row_scores_all_rows(spark, awkward_warehouse):
    model = fit_survival_model(make_passengers(spark, lambda n, sex: True, count=1))
    unlabeled = read_table(spark, awkward_warehouse, "unlabeled_passengers")
    assert (
        predict_survival(model, unlabeled).filter("survived = 1").count()
        == unlabeled.count()
    )


@pytest.mark.parametrize(
    "fit",
    [
        lambda df, settings: fit_survival_model(df, k=1, settings=settings),
        lambda df, settings: build_survival_pipeline(k=1, settings=settings).fit(df),
    ],
)
def test_tree_handles_high_cardinality_port_feature(spark, fit):
    passengers = make_passengers(spark, lambda n, sex: n // 10 % 7 < 3, count=4000)
    passengers = passengers.withColumn("embarked", expr("string(passenger_id div 10)"))
    model = fit(passengers, TreeSettings(SINGLE_TREE))
    assert (
        score_passengers(model, passengers, "survived")
        .filter("prediction <> survived")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (FeatureSettings(), ("S", 0, 3)),
        (FeatureSettings(age_policy="mean"), ("S", 4, 3)),
        (FeatureSettings(age_policy="drop"), ("S", 4, 1)),
        (FeatureSettings(age_splits=(-1, 0, 1)), ("S", 2, 3)),
        (FeatureSettings(log_fare_splits=(9,)), ("S", 0, 0)),
        (FeatureSettings(default_port="Q"), ("Q", 0, 3)),
    ],
)
def test_saved_model_preserves_feature_settings(spark, tmp_path, settings, expected):
    # The mean of the known ages is 31.5. Only passengers with a missing age have a fare above 8.
    passengers = make_passengers(spark, lambda n, sex: sex == "female", count=70)
    passengers = passengers.withColumn("fare", expr("if(age = 0, 500D, fare)"))
    study = FoldStudy(passengers, TITLE_CODES, settings=settings)
    tune_model(study, candidate_grid([6])).model.save(str(tmp_path / "model"))
    id_only_passenger = create_literal_df(
        spark, [(1,)], SCHEMAS["unlabeled_passengers"]
    )
    scored = PipelineModel.load(str(tmp_path / "model")).transform(id_only_passenger)
    assert scored.select("embarked", "age_bucket", "fare_bucket").collect() == [
        expected
    ]


@pytest.mark.parametrize("wrong", [{"age_splits": (1, 1)}, {"log_fare_splits": (2, 1)}])
def test_bucket_splits_must_be_strictly_increasing(wrong):
    with pytest.raises(ValueError, match="must rise"):
        FeatureSettings(**wrong)


def test_age_policies_are_evaluated_on_full_validation_fold(spark):
    # Only passengers with a missing age survive, and only the 'zero' policy keeps them separable.
    passengers = make_passengers(spark, lambda n, sex: n % 7 == 0, count=420)
    passengers = passengers.withColumn(
        "age", expr("if(age = 0, NULL, 30D + passenger_id % 2)")
    )
    report = compare_age_policies(FoldStudy(passengers, TITLE_CODES, 2)).collect()
    assert_same_rows(
        [row for row in report if row.fold == 0],
        [
            ("zero", 0, 210, 210, 0.0, 1.0, 1.0, True),
            ("mean", 0, 210, 210, 31.0, 0.5, 0.5, False),
            ("drop", 0, 180, 210, 31.0, None, None, False),
        ],
    )


def test_fit_raises_when_all_fares_are_missing(spark):
    passengers = make_passengers(spark, lambda n, sex: n % 2).withColumn(
        "fare", lit(0.0)
    )
    with pytest.raises(ValueError, match="no known fare"):
        fit_survival_model(passengers)


def test_loaded_model_predictions_match_original_model(
    spark, awkward_warehouse, tmp_path
):
    model = fit_survival_model(read_training_passengers(spark, awkward_warehouse), k=4)
    model.save(str(tmp_path / "model"))
    unlabeled = read_table(spark, awkward_warehouse, "unlabeled_passengers")
    args = (str(tmp_path / "model"), unlabeled, str(tmp_path / "out"))
    actual = classification.predict_with_saved_model(*args)
    assert_same_rows(actual.collect(), predict_survival(model, unlabeled).collect())
    with pytest.raises(FileExistsError):
        classification.predict_with_saved_model(*args)


def test_batch_predictions_meet_sex_majority_baseline(spark, medium_warehouse, encoded):
    predictions = classification.predict_batch(spark, medium_warehouse)
    prediction_by_id = dict(predictions.drop("probability").collect())
    prediction_by_features = {
        features: prediction_by_id[key]
        for key, label, features in encoded
        if label is None
    }
    training = [
        (label, features) for _, label, features in encoded if label is not None
    ]
    survival_rates = {
        sex: fmean(labels)
        for sex, labels in group_by_key((x[0], y) for y, x in training).items()
    }
    matched = [
        (label, features)
        for label, features in training
        if features in prediction_by_features
    ]
    assert sum(
        label == prediction_by_features[features] for label, features in matched
    ) >= sum(
        label == (survival_rates[features[0]] > 0.5) for label, features in matched
    )


def gini(labels):
    return 2 * sum(labels) * (1 - fmean(labels))


def min_split_gini(rows):
    """Return the lowest Gini impurity over title_code thresholds and other features' subsets."""
    impurities = []
    for feature_index, name in enumerate(FEATURES):
        labels_by_value = group_by_key(
            (features[feature_index], label) for label, features in rows
        )
        values = sorted(labels_by_value)
        for size in range(1, len(values)):
            for left in (
                [values[:size]] if name == "title_code" else combinations(values, size)
            ):
                children = group_by_key(
                    (value in left, labels_by_value[value]) for value in values
                )
                impurities.append(
                    sum(gini(sum(child, [])) for child in children.values())
                )
    return min(impurities)


def test_tree_nodes_have_correct_counts_and_optimal_gini_splits(
    spark, medium_warehouse, encoded
):
    table = classification.decision_tree_nodes(spark, medium_warehouse)
    nodes = {row.node_path: row for row in table.collect()}

    def validate_subtree(path, rows):
        node = nodes.pop(path)
        labels = [label for label, _ in rows]
        assert (node.n_rows, node.n_survived) == (len(labels), sum(labels))
        if node.feature is None:
            assert node.left_values is None and len(path) <= 6
            return gini(labels)
        feature_index = FEATURES.index(node.feature)
        left_values = list(map(int, node.left_values.split(",")))
        children = group_by_key(
            (features[feature_index] in left_values, (label, features))
            for label, features in rows
        )
        assert left_values == sorted(
            {features[feature_index] for _, features in children[True]}
        )
        split_gini = validate_subtree(path + "L", children[True]) + validate_subtree(
            path + "R", children[False]
        )
        assert gini(labels) > split_gini == pytest.approx(min_split_gini(rows))
        return gini(labels)

    assert len(nodes) > 3
    validate_subtree(
        "T", [(label, features) for _, label, features in encoded if label is not None]
    )
    assert not nodes


def test_grid_search_auc_matches_independent_cross_validation(
    spark, medium_warehouse, study
):
    grid = CrossValidation.run(
        study, candidate_grid([4], depths=[3, 5], forest_sizes=[5, 10])
    )
    mean_aucs = {row[:3]: row.mean_auc for row in grid.by_candidate().collect()}
    assert len(set(mean_aucs.values())) == 4
    passengers = read_training_passengers(spark, medium_warehouse)

    def compute_fold_auc(fold, settings):
        is_held_out = col("passenger_id") % 3 == fold
        model = fit_survival_model(
            passengers.filter(~is_held_out), k=4, settings=settings
        )
        scores = score_passengers(
            model, passengers.filter(is_held_out), "survived"
        ).collect()
        return pairwise_auc((row.survived, row.probability) for row in scores)

    for depth, n_trees in [(5, 10), (3, 5)]:
        fold_aucs = [
            compute_fold_auc(fold, TreeSettings(max_depth=depth, n_trees=n_trees))
            for fold in range(3)
        ]
        assert mean_aucs[4, depth, n_trees] == pytest.approx(fmean(fold_aucs), abs=1e-9)


def test_cross_validation_reports_every_fold(spark, medium_warehouse, encoded):
    report = classification.cross_validate(spark, medium_warehouse).collect()
    folds = [key % 10 for key, label, _ in encoded if label is not None]
    assert sorted(row[:4] for row in report) == [
        (k, fold, len(folds) - folds.count(fold), folds.count(fold))
        for k in (2, 3, 4)
        for fold in range(10)
    ]
    mean_aucs = {
        k: fmean(aucs)
        for k, aucs in group_by_key((row.k, row.auc) for row in report).items()
    }
    best_k = max(mean_aucs, key=mean_aucs.get)
    assert all(row.mean_auc == pytest.approx(mean_aucs[row.k]) for row in report)
    assert all(row.is_best == (row.k == best_k) for row in report)
    baseline_aucs = [
        sex_and_class_baseline_auc(encoded, lambda key, f=fold: key % 10 == f)
        for fold in range(10)
    ]
    assert mean_aucs[best_k] >= fmean(baseline_aucs) - 0.02


def test_auc_is_null_without_both_classes_and_ties_prefer_fewest_features(spark):
    passengers = make_passengers(spark, lambda n, sex: sex == "female")
    without_last_fold = passengers.filter("passenger_id % 6 < 5")
    validation, model = tune_model(
        FoldStudy(without_last_fold, TITLE_CODES, 6), candidate_grid([2, 1])
    )
    assert (validation.best.k, selected_features(model)) == (1, ["sex_index"])
    fold_aucs = [
        row.auc
        for row in validation.by_fold().filter("is_best").orderBy("fold").collect()
    ]
    assert fold_aucs == [1.0, None, 1.0, None, 1.0, None]


def test_grid_search_selects_candidate_when_no_fold_has_auc(spark):
    survivors = make_passengers(spark, lambda n, sex: True)
    study = FoldStudy(survivors, TITLE_CODES, 2)
    grid = CrossValidation.run(study, classification.FULL_GRID).by_candidate()
    assert grid.count() == 48
    assert grid.filter("is_best").collect() == [(2, 3, 5, 0, None, True)]


def test_full_grid_search_marks_highest_auc_as_best(spark, small_warehouse):
    grid = sorted(classification.param_grid_search(spark, small_warehouse).collect())
    assert len(grid) == 48 and all(
        row.mean_auc > 0.5 and row.n_folds == 10 for row in grid
    )
    assert [row for row in grid if row.is_best] == [
        max(grid, key=lambda row: row.mean_auc)
    ]


def test_refitted_model_selects_top_ranked_features(spark, small_warehouse):
    report = classification.selected_features_report(spark, small_warehouse).collect()
    ranks = dict(
        run_query(
            small_warehouse, f"SELECT feature, place FROM ({sql.CHI_SQUARE_SELECT})"
        )
    )
    k = report[0].k
    expected = [
        (name, n, ranks[name], k, ranks[name] <= k) for n, name in enumerate(FEATURES)
    ]
    assert_same_rows(report, expected)


def test_both_classifiers_meet_sex_only_baseline_out_of_fold(
    spark, medium_warehouse, encoded
):
    rows = classification.classifier_comparison(spark, medium_warehouse).collect()
    labels_by_sex = group_by_key(
        (features[0], label) for _, label, features in encoded if label is not None
    )
    baseline_scores = [
        (label, fmean(labels)) for labels in labels_by_sex.values() for label in labels
    ]
    n_positive = sum(label for label, _ in baseline_scores)
    assert sorted(row.classifier for row in rows) == ["decision_tree", "random_forest"]
    for row in rows:
        assert (row.n_positive, row.n_negative) == (
            n_positive,
            len(baseline_scores) - n_positive,
        )
        n_errors = row.false_positives + n_positive - row.true_positives
        assert row.accuracy == pytest.approx(1 - n_errors / len(baseline_scores))
        assert row.auc >= pairwise_auc(baseline_scores)


def test_pipeline_works_with_spark_cross_validator(spark):
    passengers = make_passengers(
        spark, lambda n, sex: sex == "female" and n % 3 > 0, count=120
    )
    pipeline = build_survival_pipeline(settings=TreeSettings(SINGLE_TREE))
    grid = (
        ParamGridBuilder()
        .addGrid(pipeline.getStages()[-2].numTopFeatures, [1, 2])
        .build()
    )
    evaluator = BinaryClassificationEvaluator(
        labelCol="survived", rawPredictionCol="probability"
    )
    best_model = (
        CrossValidator(
            estimator=pipeline,
            estimatorParamMaps=grid,
            evaluator=evaluator,
            numFolds=2,
            seed=1,
        )
        .fit(passengers)
        .bestModel
    )
    assert isinstance(best_model, PipelineModel)
    assert selected_features(best_model) == ["sex_index", "class_index"]


def test_every_valid_unlabeled_line_is_scored(spark, awkward_warehouse, caplog):
    caplog.set_level(logging.INFO, "featureloom")
    predictions = classification.tabular_classification(
        spark, awkward_warehouse
    ).collect()
    assert sorted(row.passenger_id for row in predictions) == [20, 20, 21, 22]
    assert {row.survived for row in predictions} <= {0, 1}
    assert "Chose" in caplog.text


@pytest.fixture(scope="module")
def mirror_warehouse(spark, medium_warehouse, tmp_path_factory):
    """Create a warehouse whose unlabeled files are its labeled files with the label removed."""
    lines = run_query(medium_warehouse, "FROM labeled_lines")
    unlabeled = [
        (*location, ",".join(line.split(",", 2)[::2])) for *location, line in lines
    ]
    tables = {"labeled_lines": lines, "unlabeled_lines": unlabeled}
    folder = tmp_path_factory.mktemp("mirror")
    return write_warehouse(folder, title_groups=TITLE_CODES.items(), **tables)


def assert_meets_sex_majority_baseline(spark, warehouse, predictions):
    prediction_by_id = {row.passenger_id: row.survived for row in predictions}
    training = scan_labeled_csv(spark, warehouse).collect()
    labels_by_sex = group_by_key((row.sex, row.survived) for row in training)
    n_baseline_correct = sum(
        max(labels.count(0), labels.count(1)) for labels in labels_by_sex.values()
    )
    assert (
        sum(row.survived == prediction_by_id[row.passenger_id] for row in training)
        >= n_baseline_correct
    )


def test_tabular_classification_meets_sex_majority_baseline(spark, mirror_warehouse):
    predictions = classification.tabular_classification(
        spark, mirror_warehouse
    ).collect()
    assert_meets_sex_majority_baseline(spark, mirror_warehouse, predictions)


def test_best_grid_candidate_is_deployed(spark, mirror_warehouse):
    grid = candidate_grid([3], depths=[1, 5], forest_sizes=[10])
    predictions = classification.deploy_grid_winner(
        spark, mirror_warehouse, grid
    ).collect()
    assert {row[3:6] for row in predictions} == {(3, 5, 10)}
    assert all(row.survived == (row.probability > 0.5) for row in predictions)
    assert_meets_sex_majority_baseline(spark, mirror_warehouse, predictions)


def test_configured_classification_uses_single_tree_and_custom_buckets(
    spark, mirror_warehouse
):
    predictions = classification.configured_classification(
        spark, mirror_warehouse
    ).collect()
    training = scan_labeled_csv(spark, mirror_warehouse).collect()
    mean_age, mean_fare = (
        round(fmean(r[name] for r in training if r[name]), 2)
        for name in ("age", "fare")
    )

    def compute_buckets(row):
        fare = row.fare or mean_fare
        fare_bucket = (
            sum(s <= round(math.log10(fare), 5) for s in (1, 1.5, 2)) if fare > 0 else 4
        )
        return (
            sum(split <= (row.age or mean_age) for split in (6, 16, 25, 40, 60)),
            fare_bucket,
        )

    unlabeled = scan_unlabeled_csv(spark, mirror_warehouse).collect()
    expected = [
        (row.passenger_id, row.embarked or "C", *compute_buckets(row))
        for row in unlabeled
    ]
    assert_same_rows([row[:4] for row in predictions], expected)
    assert len({row.probability for row in predictions}) <= 32
    assert_meets_sex_majority_baseline(spark, mirror_warehouse, predictions)
