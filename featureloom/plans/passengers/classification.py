"""Training, tuning, evaluation and batch inference jobs for survival models."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from featureloom.functions.text import to_category_string
from featureloom.models.fold_study import ALL_ROWS, N_FOLDS, FoldStudy
from featureloom.models.passenger_features import (
    FEATURES,
    LABEL,
    TITLE_CODES,
    FeatureSettings,
)
from featureloom.models.survival import (
    DECISION_THRESHOLD,
    fit_survival_model,
    predict_survival,
    score_passengers,
    selected_features,
    build_survival_pipeline,
    describe_tree_nodes,
)
from featureloom.models.survival_tuning import (
    DEPTHS,
    FEATURE_COUNTS,
    FOREST_SIZES,
    Candidate,
    CrossValidation,
    TuningResult,
    candidate_grid,
    compare_age_policies,
    compare_classifiers,
    tune_model,
)
from featureloom.models.trees import FOREST, SINGLE_TREE, TreeSettings
from featureloom.operators.profile import label_rates
from featureloom.operators.sampling import is_held_out
from featureloom.plans.passengers.features import (
    build_passenger_study,
    read_training_passengers,
)
from featureloom.sources.archive import restore_lines
from featureloom.sources.passengers import (
    LABELED_SCHEMA,
    UNLABELED_SCHEMA,
    read_passengers,
    read_predictions,
    write_predictions,
)
from featureloom.sources.storage import require_path_absent
from featureloom.sources.tables import read_table, read_title_codes
from featureloom.workspace import materialize, scratch_path

logger = logging.getLogger(__name__)

DEPLOYED_FEATURE_COUNT = 4
FULL_GRID = tuple(candidate_grid(FEATURE_COUNTS, DEPTHS, FOREST_SIZES))
CUSTOM_FEATURES = FeatureSettings(
    "mean", (6, 16, 25, 40, 60), (1, 1.5, 2), default_port="C"
)


def classify_passenger_files(
    spark: SparkSession,
    labeled_path: str,
    unlabeled_path: str,
    output_path: str,
    title_codes: Mapping[str, int] = TITLE_CODES,
    n_folds: int = N_FOLDS,
    candidates: Sequence[Candidate] = tuple(candidate_grid()),
    features: FeatureSettings = FeatureSettings(),
    model_path: str | None = None,
) -> tuple[TuningResult, DataFrame]:
    """Tune a model on labeled CSV files and write a prediction for each unlabeled passenger.

    The best candidate is refitted on all rows. If `model_path` is set, the model is saved there
    and reloaded before scoring. Returns the tuning result and the predictions, including the
    port, bucket and probability columns.
    """
    for path in filter(None, (output_path, model_path)):
        require_path_absent(spark, path)
    labeled = read_passengers(spark, labeled_path, LABELED_SCHEMA)
    validation, model = tune_model(
        FoldStudy(labeled, title_codes, n_folds, features), candidates
    )
    for candidate in candidates:
        logger.info("Mean ROC area %s: %s", validation.mean_area(candidate), candidate)
    logger.info(
        "Chose %s, with %s", validation.best, ", ".join(selected_features(model))
    )
    if model_path:
        model.save(model_path)
        model = PipelineModel.load(model_path)

    unlabeled = read_passengers(spark, unlabeled_path, UNLABELED_SCHEMA)
    bucket_cols = [
        col(name).cast("int").alias(name, metadata={})
        for name in ("age_bucket", "fare_bucket")
    ]
    predictions = predict_survival(model, unlabeled, "embarked", *bucket_cols)
    write_predictions(predictions, output_path)
    return TuningResult(validation, model), predictions


def _classify_archive(
    spark: SparkSession, sf_dir: str, output: str, **options
) -> tuple[TuningResult, DataFrame]:
    labeled_path = restore_lines(read_table(spark, sf_dir, "labeled_lines"))
    unlabeled_path = restore_lines(read_table(spark, sf_dir, "unlabeled_lines"))
    title_codes = read_title_codes(spark, sf_dir)
    return classify_passenger_files(
        spark, labeled_path, unlabeled_path, output, title_codes, **options
    )


def tabular_classification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `classify_passenger_files` on the archived CSV files and read back the predictions."""
    _classify_archive(spark, sf_dir, output_path := scratch_path(spark, "predictions"))
    return read_predictions(spark, output_path)


def deploy_grid_winner(
    spark: SparkSession, sf_dir: str, grid: Sequence[Candidate] = FULL_GRID
) -> DataFrame:
    """Run a grid search and return the best forest's predictions with its hyperparameters."""
    output_path = scratch_path(spark, "predictions")
    (validation, _), predictions = _classify_archive(
        spark, sf_dir, output_path, candidates=grid
    )
    best = validation.best
    return predictions.select("passenger_id", "probability", LABEL).withColumns(
        {
            "k": lit(best.k),
            "max_depth": lit(best.settings.max_depth),
            "n_trees": lit(best.settings.n_trees),
            "mean_auc": lit(validation.mean_area(best)).cast("double"),
        }
    )


def configured_classification(
    spark: SparkSession,
    sf_dir: str,
    classifier: str = SINGLE_TREE,
    features: FeatureSettings = CUSTOM_FEATURES,
) -> DataFrame:
    """Train and predict with custom classifier, imputation and bucketing settings.

    The model is saved and reloaded before scoring.
    """
    _, predictions = _classify_archive(
        spark,
        sf_dir,
        scratch_path(spark, "predictions"),
        candidates=candidate_grid(settings=TreeSettings(classifier)),
        features=features,
        model_path=scratch_path(spark, "survival-model"),
    )
    return predictions


def baseline_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return baseline predictions using the majority class for each sex."""
    sex = to_category_string("sex").alias("sex")
    output_path = scratch_path(spark, "predictions")
    rates = label_rates(
        read_training_passengers(spark, sf_dir), [sex], LABEL, "n_survived"
    )
    majority_labels = rates.select(
        "sex", (col("rate") > DECISION_THRESHOLD).cast("int").alias(LABEL)
    )
    unlabeled = read_table(spark, sf_dir, "unlabeled_passengers").select(
        "passenger_id", sex
    )
    predictions = unlabeled.join(
        materialize(majority_labels, "majorities"), "sex", "left"
    )
    write_predictions(predictions.fillna(0, LABEL), output_path)
    return read_predictions(spark, output_path)


def _train_test_split(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split labeled passengers into a training set and a deduplicated test set."""
    passengers = read_training_passengers(spark, sf_dir)
    is_test = is_held_out("passenger_id")
    input_cols = [
        "passenger_id",
        LABEL,
        "full_name",
        "sex",
        "pclass",
        "embarked",
        "age",
        "fare",
    ]
    return (
        passengers.filter(~is_test),
        passengers.filter(is_test).select(input_cols).distinct(),
    )


def _score_held_out(spark: SparkSession, sf_dir: str, classifier: str) -> DataFrame:
    train_df, test_df = _train_test_split(spark, sf_dir)
    title_codes = read_title_codes(spark, sf_dir)
    model = fit_survival_model(train_df, title_codes, settings=TreeSettings(classifier))
    return score_passengers(model, test_df, LABEL)


def random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a random forest and score the 20% held-out test set."""
    return _score_held_out(spark, sf_dir, FOREST)


def decision_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a decision tree and score the 20% held-out test set."""
    return _score_held_out(spark, sf_dir, SINGLE_TREE)


def fit_stage_chain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the ML pipeline with feature selection and score the held-out test set."""
    train_df, test_df = _train_test_split(spark, sf_dir)
    pipeline = build_survival_pipeline(
        read_title_codes(spark, sf_dir), DEPLOYED_FEATURE_COUNT
    )
    return score_passengers(pipeline.fit(train_df), test_df, LABEL)


def decision_tree_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the nodes of a survival decision tree with their splits and counts."""
    return describe_tree_nodes(build_passenger_study(spark, sf_dir, n_folds=0))


def cross_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the forest's ROC AUC on each of ten folds, with 2, 3 and 4 selected features."""
    return (
        tune_model(build_passenger_study(spark, sf_dir))
        .validation.by_fold()
        .drop("max_depth", "n_trees")
    )


def param_grid_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cross-validated ROC AUC for each feature count, tree depth and forest size."""
    return CrossValidation.run(
        build_passenger_study(spark, sf_dir), FULL_GRID
    ).by_candidate()


def age_policy_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare forest performance when missing ages are zero-filled, mean-imputed or dropped."""
    return compare_age_policies(build_passenger_study(spark, sf_dir))


def selected_features_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each feature's vector index, rank and whether the refitted best model selects it."""
    study = build_passenger_study(spark, sf_dir)
    tuning = tune_model(study)
    feature_index = array_position(lit(list(FEATURES)), col("feature")) - 1
    return study.feature_tests.filter(col("trial") == ALL_ROWS).select(
        "feature",
        feature_index.cast("int").alias("slot"),
        "place",
        lit(tuning.validation.best.k).alias("k"),
        col("feature").isin(selected_features(tuning.model)).alias("selected"),
    )


def classifier_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare a random forest and a decision tree on their out-of-fold predictions."""
    classifier_settings = [TreeSettings(FOREST), TreeSettings(SINGLE_TREE)]
    return compare_classifiers(
        build_passenger_study(spark, sf_dir), classifier_settings
    )


def save_survival_model(spark: SparkSession, sf_dir: str) -> str:
    """Fit a forest on all training rows with the top four features, save it and return its path."""
    train_df = read_training_passengers(spark, sf_dir)
    path = scratch_path(spark, "survival-model")
    fit_survival_model(
        train_df, read_title_codes(spark, sf_dir), DEPLOYED_FEATURE_COUNT
    ).save(path)
    return path


def predict_with_saved_model(
    model_path: str, passengers: DataFrame, output_path: str
) -> DataFrame:
    """Write predictions to a new CSV directory and return them with their probabilities."""
    require_path_absent(passengers.sparkSession, output_path)
    predictions = predict_survival(PipelineModel.load(model_path), passengers)
    predictions = materialize(predictions, "probabilities")
    write_predictions(predictions, output_path)
    return predictions


def predict_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run batch inference on the unlabeled passenger table with a saved and reloaded model."""
    unlabeled = read_table(spark, sf_dir, "unlabeled_passengers")
    output_path = scratch_path(spark, "predictions")
    return predict_with_saved_model(
        save_survival_model(spark, sf_dir), unlabeled, output_path
    )
