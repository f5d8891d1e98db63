"""Verify that streams recover from worst-case failures and match the equivalent batch results."""

import os
import shutil
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml import PipelineModel

from featureloom.models.clicks import fit_click_model, score_clicks
from featureloom.models.survival import predict_survival
from featureloom.plans.clicks.log_files import click_log_ingest
from featureloom.plans.passengers.classification import save_survival_model
from featureloom.plans.passengers.files import scan_unlabeled_csv
from featureloom.sources import batch_tables
from featureloom.sources.archive import (
    restore_click_log,
    restore_exports,
    restore_lines,
)
from featureloom.sources.click_log import accepted_rows, quarantined_rows
from featureloom.sources.passengers import read_predictions
from featureloom.sources.posts import parse_posts, record_version
from featureloom.sources.tables import read_stop_words, read_table
from featureloom.sources.text_files import read_csv_records
from featureloom.streaming import backfills, clicks, passengers, posts, sql
from featureloom.streaming.feed import Feed
from tests.awkward_tables import AD_LINES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    mean_log_loss,
    pairwise_auc,
    run_query,
)


class FileDeliverySimulator:
    """Deliver restored files to a feed in two groups, the second with much older mtimes."""

    def __init__(self, source_uri, base_dir):
        self.files = sorted(
            Path(urlparse(source_uri).path).glob("[a-z]*"), reverse=True
        )
        self.landing = base_dir / "landing"
        self.output = str(base_dir / "output")
        self.feed = Feed(
            str(self.landing), str(base_dir / "progress"), files_per_batch=2
        )
        self.landing.mkdir()

    def waves(self):
        midpoint = len(self.files) // 2
        for files, age_seconds in (
            (self.files[:midpoint], 0),
            (self.files[midpoint:], 400 * 86_400),
        ):
            for file in files:
                mtime = file.stat().st_mtime - age_seconds
                os.utime(shutil.copy(file, self.landing), (mtime, mtime))
            yield self.feed

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash right after the sink write."""
        commits_dir = Path(self.feed.checkpoint, "commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def run(self, start):
        for feed in self.waves():
            while True:
                try:
                    start(feed).awaitTermination()
                    break
                except StreamingQueryException as error:
                    assert "simulated crash" in str(error)
            self.forget_last_commit()


@pytest.fixture
def crashes(monkeypatch):
    """Fail every third batch write before its commit marker is created."""
    original_create_marker = batch_tables.create_marker
    call_counter = count(2)

    def flaky_create_marker(spark, path):
        if next(call_counter) % 3 == 0:
            raise OSError("simulated crash")
        original_create_marker(spark, path)

    monkeypatch.setattr(batch_tables, "create_marker", flaky_create_marker)


@pytest.fixture
def ad_log(spark, awkward_warehouse, tmp_path, crashes):
    lines = read_table(spark, awkward_warehouse, "ad_log_lines")
    return FileDeliverySimulator(restore_click_log(lines, min_files=6), tmp_path)


@pytest.fixture
def exports(spark, awkward_warehouse, tmp_path, crashes):
    return FileDeliverySimulator(
        restore_exports(read_table(spark, awkward_warehouse, "post_files")), tmp_path
    )


def test_ingest_stores_each_log_position_exactly_once(spark, awkward_warehouse, ad_log):
    ad_log.run(lambda feed: clicks.start_ingest(spark, feed, ad_log.output))
    ingested = clicks.ingested_lines_table(spark, ad_log.output).read()
    assert_matches_sql(
        accepted_rows(ingested), awkward_warehouse, sql.STREAM_CLICK_INGEST
    )
    assert accepted_rows(ingested).count() + quarantined_rows(ingested).count() == len(
        AD_LINES
    )


def test_late_data_deduplication_scans_only_affected_key_ranges(spark, tmp_path):
    def make_batch(batch_id):
        return spark.range(1000 * batch_id, 1000 * (batch_id + 1), 10, 1).toDF(
            "log_pos"
        )

    table = clicks.DeduplicatedLog(spark, str(tmp_path), "log_pos bigint")
    for batch_id in range(50):
        table.admit(
            make_batch(batch_id).filter("log_pos <> 500"), batch_id, lambda df: df
        )
    late_batch = make_batch(50).union(make_batch(0))
    scanned_partitions = {
        Path(file).parent.name for file in table.seen(late_batch, 50).inputFiles()
    }
    assert scanned_partitions == {"key_range=0", "key_range=48"}
    table.admit(late_batch, 50, lambda df: df)
    assert sorted(row.log_pos for row in table.read().collect()) == list(
        range(0, 51_000, 10)
    )


def test_existing_table_rejects_new_checkpoint(spark, tmp_path):
    clicks.ingested_lines_table(spark, str(tmp_path / "table")).append(
        spark.range(0), batch=0
    )
    feed = Feed(str(tmp_path), str(tmp_path / "new-checkpoint"))
    with pytest.raises(ValueError, match="its own checkpoint"):
        clicks.start_ingest(spark, feed, str(tmp_path / "table"))


def test_late_data_updates_hourly_rates(spark, awkward_warehouse, ad_log, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    ad_log.run(lambda feed: clicks.start_hourly_rates(spark, feed, ad_log.output))
    configure({"spark.sql.session.timeZone": "UTC"})
    hourly_rates = clicks.hourly_rates_table(spark, ad_log.output).read()
    assert_matches_sql(hourly_rates, awkward_warehouse, sql.STREAM_HOURLY_CLICK_RATE)


def test_category_rates_count_each_log_position_exactly_once(
    spark, awkward_warehouse, ad_log
):
    ad_log.run(lambda feed: clicks.start_category_rates(spark, feed, ad_log.output))
    category_rates = clicks.category_rates_table(spark, ad_log.output).read()
    assert_matches_sql(
        category_rates, awkward_warehouse, sql.STREAM_CLICK_RATE_BY_CATEGORY
    )


def test_streaming_click_scores_match_batch_scores(
    spark, awkward_warehouse, ad_log, tmp_path
):
    model = fit_click_model(
        read_table(spark, awkward_warehouse, "ad_impressions"), n_slots=256
    )
    model.save(model_path := str(tmp_path / "model"))
    ad_log.run(
        lambda feed: clicks.start_scoring(spark, feed, model_path, ad_log.output)
    )
    assert_same_rows(
        clicks.click_scores_table(spark, ad_log.output).read().drop("batch").collect(),
        score_clicks(model, click_log_ingest(spark, awkward_warehouse)).collect(),
    )


def test_streaming_predictions_match_batch_predictions(
    spark, small_warehouse, tmp_path
):
    model_path = save_survival_model(spark, small_warehouse)
    lines = read_table(spark, small_warehouse, "unlabeled_lines")
    simulator = FileDeliverySimulator(restore_lines(lines, min_files=6), tmp_path)
    simulator.run(
        lambda feed: passengers.start_scoring(spark, feed, model_path, simulator.output)
    )
    unlabeled = scan_unlabeled_csv(spark, small_warehouse)
    batch_predictions = predict_survival(PipelineModel.load(model_path), unlabeled)
    expected = batch_predictions.drop("probability").collect()
    assert_same_rows(read_predictions(spark, simulator.output).collect(), expected)
    assert_same_rows(
        backfills.stream_passenger_scoring(spark, small_warehouse).collect(), expected
    )


def test_each_export_is_appended_to_training_table_exactly_once(
    spark, awkward_warehouse, exports
):
    stop_words = read_stop_words(spark, awkward_warehouse)
    exports.run(
        lambda feed: posts.start_training_table(spark, feed, stop_words, exports.output)
    )
    training_rows = (
        posts.training_rows_table(spark, exports.output).read().drop("batch")
    )
    assert_matches_sql(training_rows, awkward_warehouse, sql.STREAM_TAG_TRAINING_TABLE)


def test_upsert_ignores_stale_and_duplicate_exports(
    spark, awkward_warehouse, exports, monkeypatch
):
    table = posts.TagTable(
        spark, exports.output, read_stop_words(spark, awkward_warehouse)
    )

    def start_query(feed):
        table.start_from(read_table(spark, awkward_warehouse, "forum_posts"))
        return table.follow(feed)

    exports.run(start_query)
    assert_matches_sql(table.read(), awkward_warehouse, sql.TAG_TABLE_UPSERT)
    monkeypatch.undo()
    for batch_id, file in enumerate(exports.files, start=100):
        records = read_csv_records(spark, str(file))
        table.merge(parse_posts(records, record_version().alias("version")), batch_id)
    assert_matches_sql(table.read(), awkward_warehouse, sql.TAG_TABLE_UPSERT)


def test_model_trained_on_history_beats_baseline_on_streamed_clicks(
    spark, medium_warehouse
):
    scored = [
        row[1:]
        for row in backfills.stream_click_scoring(spark, medium_warehouse).collect()
    ]
    [(base_rate,)] = run_query(
        medium_warehouse, "SELECT avg(clicked) FROM ad_impressions"
    )
    assert pairwise_auc(scored) >= 0.68
    assert mean_log_loss(scored) < mean_log_loss(
        (label, base_rate) for label, _ in scored
    )
