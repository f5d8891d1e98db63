"""Backfills that replay archived warehouse data through the streaming jobs in micro-batches.

Each backfill restores the raw files, runs its job to completion and returns the output table.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from featureloom.models.clicks import fit_click_model
from featureloom.plans.passengers.classification import save_survival_model
from featureloom.sources.archive import (
    restore_click_log,
    restore_exports,
    restore_lines,
)
from featureloom.sources.click_log import accepted_rows
from featureloom.sources.passengers import read_predictions
from featureloom.sources.storage import count_files
from featureloom.sources.tables import read_stop_words, read_table
from featureloom.streaming import clicks, passengers, posts
from featureloom.streaming.feed import Feed
from featureloom.workspace import scratch_path

MIN_BATCHES = 3
MIN_FILES = 4 * MIN_BATCHES


def _create_feed(spark: SparkSession, landing: str) -> Feed:
    # Exclude the one marker file that every restored directory contains.
    n_files = count_files(spark, landing) - 1
    files_per_batch = min(
        max(1, math.ceil(n_files / MIN_BATCHES)), Feed.files_per_batch
    )
    return Feed(landing, scratch_path(spark, "progress"), files_per_batch)


def _create_click_feed(spark: SparkSession, sf_dir: str) -> Feed:
    return _create_feed(
        spark, restore_click_log(read_table(spark, sf_dir, "ad_log_lines"), MIN_FILES)
    )


def _create_export_feed(spark: SparkSession, sf_dir: str) -> Feed:
    return _create_feed(spark, restore_exports(read_table(spark, sf_dir, "post_files")))


def stream_click_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the ad log and return its valid typed rows, deduplicated by log position."""
    path = scratch_path(spark, "ad-log")
    clicks.start_ingest(
        spark, _create_click_feed(spark, sf_dir), path
    ).awaitTermination()
    return accepted_rows(clicks.ingested_lines_table(spark, path).read())


def stream_hourly_click_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute valid and rejected line counts and the click rate for each hour of the ad log."""
    path = scratch_path(spark, "hourly-rates")
    clicks.start_hourly_rates(
        spark, _create_click_feed(spark, sf_dir), path
    ).awaitTermination()
    return clicks.hourly_rates_table(spark, path).read()


def stream_click_rate_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the running click rate for each value of the first categorical feature."""
    path = scratch_path(spark, "category-rates")
    clicks.start_category_rates(
        spark, _create_click_feed(spark, sf_dir), path
    ).awaitTermination()
    return clicks.category_rates_table(spark, path).read()


def stream_click_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model on historical impressions and predict click probabilities for the raw ad log."""
    model_path = scratch_path(spark, "click-model")
    path = scratch_path(spark, "click-scores")
    fit_click_model(read_table(spark, sf_dir, "ad_impressions")).save(model_path)
    clicks.start_scoring(
        spark, _create_click_feed(spark, sf_dir), model_path, path
    ).awaitTermination()
    return clicks.click_scores_table(spark, path).read().drop("batch")


def stream_passenger_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model on the warehouse's passengers and predict survival for the unlabeled files."""
    model_path = save_survival_model(spark, sf_dir)
    path = scratch_path(spark, "predictions")
    feed = _create_feed(
        spark, restore_lines(read_table(spark, sf_dir, "unlabeled_lines"), MIN_FILES)
    )
    passengers.start_scoring(spark, feed, model_path, path).awaitTermination()
    return read_predictions(spark, path)


def stream_tag_training_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the tag training table by incrementally appending the rows of each forum export."""
    feed = _create_export_feed(spark, sf_dir)
    path = scratch_path(spark, "tag-rows")
    posts.start_training_table(
        spark, feed, read_stop_words(spark, sf_dir), path
    ).awaitTermination()
    return posts.training_rows_table(spark, path).read().drop("batch")


def tag_table_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initialize the tag training table from the warehouse's posts, then upsert later exports."""
    table = posts.TagTable(
        spark, scratch_path(spark, "tag-table"), read_stop_words(spark, sf_dir)
    )
    table.start_from(read_table(spark, sf_dir, "forum_posts"))
    table.follow(_create_export_feed(spark, sf_dir)).awaitTermination()
    return table.read()
