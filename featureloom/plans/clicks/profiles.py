"""Profiling jobs for ad feature distributions and their relationship to the click label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from featureloom.functions.numeric import bucketize, magnitude_bucket
from featureloom.operators.chi_square import rank_features
from featureloom.operators.correlation import pairwise_pearson
from featureloom.operators.metrics import compute_roc_auc, count_labels_by_score
from featureloom.operators.ordering import RankedColumn, small_table_window
from featureloom.operators.profile import (
    summarize_features,
    label_rates,
    label_rates_by_category,
    fill_missing_keys,
)
from featureloom.operators.shift import compute_category_shift
from featureloom.operators.sketches import (
    approximate_distinct,
    approximate_splits,
    frequent_values,
)
from featureloom.plans.clicks.log_files import click_log_ingest
from featureloom.sources.click_log import CATEGORICAL_FEATURES, INTEGER_FEATURES
from featureloom.sources.tables import read_table


def ad_impressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the ad impressions table."""
    return read_table(spark, sf_dir, "ad_impressions")


def _unpivot_integer_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ad_impressions(spark, sf_dir).unpivot(
        "clicked", list(INTEGER_FEATURES), "feature", "value"
    )


def click_feature_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize all 39 features: missing and distinct counts, mode, range and mean."""
    return summarize_features(
        ad_impressions(spark, sf_dir), INTEGER_FEATURES, CATEGORICAL_FEATURES
    )


def click_rate_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the click rate per category. The log is sampled by class, so rates are relative."""
    return label_rates_by_category(
        ad_impressions(spark, sf_dir), CATEGORICAL_FEATURES, "clicked", "n_clicks"
    )


def click_rate_by_bucket(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the click rate per order-of-magnitude bucket of each integer feature."""
    group_cols = ["feature", magnitude_bucket("value").alias("bucket_no")]
    return label_rates(
        _unpivot_integer_features(spark, sf_dir), group_cols, "clicked", "n_clicks"
    )


def click_rate_drift(
    spark: SparkSession, sf_dir: str, n_slices: int = 100
) -> DataFrame:
    """Compute the click rate and cumulative click rate over equal-sized slices of the log.

    Slices are based on log position because the log has no timestamps.
    """
    impressions = ad_impressions(spark, sf_dir)
    slice_starts = RankedColumn(impressions, "log_pos").slice_starts(n_slices)
    slices = impressions.groupBy(
        bucketize("log_pos", slice_starts).alias("slice_no")
    ).agg(
        F.min("log_pos").alias("first_pos"),
        F.max("log_pos").alias("last_pos"),
        count("*").alias("n_rows"),
        count_if(col("clicked") == 1).alias("n_clicks"),
    )
    running_window = small_table_window().orderBy("slice_no")
    return slices.withColumns(
        {
            "rate": col("n_clicks") / col("n_rows"),
            "running_rate": F.sum("n_clicks").over(running_window)
            / F.sum("n_rows").over(running_window),
        }
    )


def click_feature_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each feature's distribution shift between historical data and new log files.

    Integer features are compared by order of magnitude, and categorical features by value.
    """
    magnitudes = {
        name: when(col(name).isNotNull(), magnitude_bucket(name))
        for name in INTEGER_FEATURES
    }
    history_df = ad_impressions(spark, sf_dir)
    new_df = click_log_ingest(spark, sf_dir)
    features = [*INTEGER_FEATURES, *CATEGORICAL_FEATURES]
    return compute_category_shift(
        history_df.withColumns(magnitudes), new_df.withColumns(magnitudes), features
    )


def click_chi_square(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank categorical features by a chi-square test against the click label."""
    return rank_features(ad_impressions(spark, sf_dir), CATEGORICAL_FEATURES, "clicked")


def click_feature_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations to identify redundant integer features."""
    return pairwise_pearson(ad_impressions(spark, sf_dir), INTEGER_FEATURES)


def click_feature_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the ROC AUC of each integer feature as a click score, ranking nulls lowest."""
    counts = count_labels_by_score(
        _unpivot_integer_features(spark, sf_dir), "value", "clicked", ["feature"]
    )
    auc_df = compute_roc_auc(counts, ["feature"]).selectExpr(
        "feature", "n_scored AS n_present", "auc"
    )
    return fill_missing_keys(auc_df, "feature", INTEGER_FEATURES, zeros=["n_present"])


def click_distinct_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cardinality of each categorical feature, for sizing index dictionaries."""
    return approximate_distinct(ad_impressions(spark, sf_dir), CATEGORICAL_FEATURES)


def click_quantile_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate deciles of the integer features for use as bucket boundaries."""
    splits = approximate_splits(
        ad_impressions(spark, sf_dir), INTEGER_FEATURES, n_buckets=10
    )
    return splits.withColumnRenamed("split_no", "decile")


def click_frequent_categories(
    spark: SparkSession, sf_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the frequent values of each categorical feature without counting rare values."""
    return frequent_values(
        ad_impressions(spark, sf_dir), CATEGORICAL_FEATURES, min_share
    )
