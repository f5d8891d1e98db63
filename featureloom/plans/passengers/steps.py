"""Individual passenger feature preparation steps, showing inputs alongside their outputs."""

from pyspark.sql import DataFrame, SparkSession

from featureloom.functions import text
from featureloom.functions.numeric import finite_or_null, log10_rounded
from featureloom.models.passenger_features import (
    LABEL,
    age_bucket,
    fare_bucket,
    with_fixed_features,
)
from featureloom.sources.tables import read_table, read_title_codes


def _read_passengers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "labeled_passengers")


def project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the name, ticket and cabin columns and rename the survival column to `label`."""
    projected_df = _read_passengers(spark, sf_dir).drop("full_name", "ticket", "cabin")
    return projected_df.withColumnRenamed(LABEL, "label")


def derive_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the features that need no fitting for every passenger, regardless of label."""
    features_df = with_fixed_features(
        _read_passengers(spark, sf_dir), read_title_codes(spark, sf_dir)
    )
    return features_df.select("passenger_id", "title_code", "embarked", "age_bucket")


def extract_title(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the title from each passenger's full name."""
    title = text.extract_title("full_name").alias("title")
    return _read_passengers(spark, sf_dir).select("passenger_id", "full_name", title)


def map_title_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each passenger's title to its group code, defaulting to 0 for unknown titles."""
    title_code = text.map_codes("title", read_title_codes(spark, sf_dir)).alias(
        "title_code"
    )
    return extract_title(spark, sf_dir).select("passenger_id", "title", title_code)


def log10_round(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rounded base-10 logarithm of each fare, without imputation."""
    log_fare = log10_rounded(finite_or_null("fare")).alias("log_fare")
    return _read_passengers(spark, sf_dir).select("passenger_id", "fare", log_fare)


def bucketize_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each passenger's age to a bucket."""
    bucket = age_bucket("age").alias("age_bucket")
    return _read_passengers(spark, sf_dir).select("passenger_id", "age", bucket)


def bucketize_log_fare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each fare to a log-scale bucket, without imputation."""
    bucket = fare_bucket(finite_or_null("fare")).alias("fare_bucket")
    return _read_passengers(spark, sf_dir).select("passenger_id", "fare", bucket)
