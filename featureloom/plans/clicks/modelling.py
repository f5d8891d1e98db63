"""Feature encoding and click prediction for the ad log, always training on earlier rows only."""

import logging
import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, lit

from featureloom.functions.numeric import log_count
from featureloom.models.click_tuning import walk_forward_validate
from featureloom.models.clicks import (
    click_label,
    fit_click_forest,
    fit_click_model,
    integer_imputer,
    score_clicks,
)
from featureloom.models.logistic import fit_dense_logistic
from featureloom.operators.indexing import apply_index, build_frequency_index
from featureloom.operators.metrics import (
    evaluate_target_encoding,
    evaluate_probabilities,
)
from featureloom.operators.ordering import with_running_totals
from featureloom.operators.sampling import (
    correct_for_subsampling,
    split_by_position,
    subsample_classes,
)
from featureloom.operators.sizing import create_literal_df
from featureloom.plans.clicks.profiles import ad_impressions
from featureloom.sources.click_log import CATEGORICAL_FEATURES, INTEGER_FEATURES
from featureloom.sources.storage import require_path_absent
from featureloom.workspace import materialize, scratch_path, write_table

logger = logging.getLogger(__name__)

TRAIN_SHARE = Fraction(4, 5)


def _with_train_flag(impressions: DataFrame) -> DataFrame:
    return impressions.withColumn(
        "is_train", split_by_position(impressions, "log_pos", TRAIN_SHARE)[0]
    )


def _train_test_split(impressions: DataFrame) -> tuple[DataFrame, int, DataFrame]:
    """Split by log position and return the training set, its row count and the test set."""
    is_train, n_train = split_by_position(impressions, "log_pos", TRAIN_SHARE)
    return impressions.filter(is_train), n_train, impressions.filter(~is_train)


def click_category_index(
    spark: SparkSession, sf_dir: str, output_path: str | None = None
) -> DataFrame:
    """Build a frequency-ordered index of all categorical features and write it as one table."""
    index_df = build_frequency_index(
        ad_impressions(spark, sf_dir), CATEGORICAL_FEATURES
    )
    return write_table(index_df, output_path or scratch_path(spark, "dictionary"))


def click_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean-impute integer features and index categorical ones, fitting both on the training set."""
    df = _with_train_flag(ad_impressions(spark, sf_dir))
    train_df = df.filter("is_train")
    index_df = materialize(
        build_frequency_index(train_df, CATEGORICAL_FEATURES), "dictionary"
    )
    indexed = apply_index(
        df,
        index_df,
        dict(zip(CATEGORICAL_FEATURES, CATEGORICAL_FEATURES)),
        key=["log_pos"],
    )
    imputed = integer_imputer().fit(train_df).transform(indexed)
    return imputed.select(
        "log_pos", "is_train", "clicked", *INTEGER_FEATURES, *CATEGORICAL_FEATURES
    )


def click_rate_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate how well each feature's target encoding ranks test rows, and count unseen values."""
    df = _with_train_flag(ad_impressions(spark, sf_dir))
    return evaluate_target_encoding(df, CATEGORICAL_FEATURES, "clicked", "is_train")


def train_click_model(impressions: DataFrame, model_path: str) -> DataFrame:
    """Fit a logistic regression on the training set, save it and return its test set scores.

    The test ROC AUC and log loss are logged and saved with the model as `held_out_quality`.
    """
    require_path_absent(impressions.sparkSession, model_path)
    train_df, n_train, test_df = _train_test_split(impressions)
    model = fit_click_model(train_df, n_rows=n_train)
    model.save(model_path)
    scores = materialize(score_clicks(model, test_df), "click-scores")
    report = evaluate_probabilities(scores, "probability", "clicked")
    metrics = write_table(report, f"{model_path}/held_out_quality").first()
    logger.info("Held-out ROC area %s, log loss %s", metrics.auc, metrics.log_loss)
    return scores


def click_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict click probabilities for the last 20% of the log with logistic regression."""
    return train_click_model(
        ad_impressions(spark, sf_dir), scratch_path(spark, "click-model")
    )


def click_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict click probabilities for the last 20% of the log with a random forest."""
    train_df, n_train, test_df = _train_test_split(ad_impressions(spark, sf_dir))
    return score_clicks(fit_click_forest(train_df, n_rows=n_train), test_df)


def click_calibration(
    spark: SparkSession, sf_dir: str, click_rate: float = 0.5, other_rate: float = 0.1
) -> DataFrame:
    """Compare observed and predicted click rates per score decile of the test set.

    The model is fit on a stratified sample of the training set, which inflates its raw
    probabilities; the corrected probabilities remove that bias. Returns an empty DataFrame if
    either class is missing from the sample.
    """
    train_df, _, test_df = _train_test_split(ad_impressions(spark, sf_dir))
    sample_df = subsample_classes(
        train_df, "log_pos", "clicked", click_rate, other_rate
    )
    class_counts = [
        count for _, count in sample_df.groupBy(click_label()).count().collect()
    ]
    if len(class_counts) == 2:
        scores = score_clicks(
            fit_click_model(sample_df, n_rows=sum(class_counts)), test_df
        )
    else:
        scores = create_literal_df(
            spark, [], "log_pos long, clicked int, probability double"
        )
    scores = materialize(scores.withColumn("n", lit(1)), "click-scores")
    ranked = with_running_totals(scores, ["probability", "log_pos"], ["n"])
    n_rows = F.count("*")
    n_clicks = count_if(col("clicked") == 1)
    return ranked.groupBy(expr("int(1 + 10 * (place - 1) div total_n) AS decile")).agg(
        n_rows.alias("n_rows"),
        n_clicks.alias("n_clicks"),
        (n_clicks / n_rows).alias("rate"),
        avg("probability").alias("mean_raw"),
        avg(correct_for_subsampling("probability", click_rate, other_rate)).alias(
            "mean_corrected"
        ),
    )


def click_model_tuning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate three logistic regression penalties with four-fold walk-forward validation."""
    return walk_forward_validate(
        ad_impressions(spark, sf_dir), penalty_powers=(-3, -2, -1), n_slices=5
    )


def click_logistic_fit(
    spark: SparkSession, sf_dir: str, penalty: float = 0.01
) -> DataFrame:
    """Return odds ratios for log-transformed integer features; empty unless both classes occur."""
    impressions = ad_impressions(spark, sf_dir)
    odds_ratios = []
    if impressions.select(click_label()).distinct().count() == 2:
        features = [log_count(name) for name in INTEGER_FEATURES]
        weights = fit_dense_logistic(impressions, features, click_label(), penalty)
        odds_ratios = list(
            zip(["intercept", *INTEGER_FEATURES], map(math.exp, weights))
        )
    return create_literal_df(spark, odds_ratios, "feature string, odds_ratio double")
