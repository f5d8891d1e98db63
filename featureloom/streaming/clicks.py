"""Ingest, aggregate and score the ad log stream, processing each log position exactly once."""

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    pmod,
    timestamp_micros,
    try_divide,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from featureloom.functions.text import to_category_string
from featureloom.models.clicks import score_clicks
from featureloom.sources.batch_tables import BatchLog, KeyedTable, read_partitions
from featureloom.sources.click_log import (
    VALIDATED_SCHEMA,
    parse_click_lines,
    parse_positioned_lines,
    triage_click_lines,
    valid_impressions,
)
from featureloom.sources.key_ranges import assign_key_range, get_affected_ranges
from featureloom.sources.storage import exists
from featureloom.streaming.feed import Feed

MICROS_PER_HOUR = 3_600_000_000


class DeduplicatedLog(BatchLog):
    """An append-only table of transformed log lines, deduplicated by `log_pos`.

    Duplicates can arrive arbitrarily late, so a state store could never evict a position. The
    positions are stored in range-partitioned Parquet instead, and each batch is checked only
    against the ranges its lines fall into. A late file requires reading one more range.
    """

    def admit(
        self,
        lines: DataFrame,
        batch_id: int,
        transform: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Drop duplicate and previously seen lines, apply `transform` and append the result.

        A failed batch is retried with the same lines, so any positions it already wrote remain
        valid. They are used only to deduplicate later batches.
        """
        if not self.has(batch_id):
            new_lines = lines.distinct().join(
                self.seen(lines, batch_id), "log_pos", "left_anti"
            )
            range_col = assign_key_range(lines, "log_pos", self.path)
            positions = lines.select(
                "log_pos", lit(batch_id).cast("long").alias("batch"), range_col
            )
            positions = positions.dropna().hint("rebalance", "key_range")
            positions.write.parquet(f"{self.path}/positions", "append", "key_range")
            self.append(transform(new_lines), batch_id, partition_by)

    def seen(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Return the log positions recorded by earlier batches in the key ranges of `lines`."""
        root = f"{self.path}/positions"
        range_col = assign_key_range(lines, "log_pos", self.path)
        folders = [
            f"{root}/key_range={range_id}"
            for range_id in get_affected_ranges(lines, range_col)
        ]
        folders = [folder for folder in folders if exists(self.spark, folder)]
        positions = read_partitions(
            self.spark, root, folders, "log_pos bigint, batch bigint"
        )
        return positions.filter(col("batch") < batch_id).select("log_pos")


def ingested_lines_table(spark: SparkSession, path: str) -> DeduplicatedLog:
    """Return the output table of `start_ingest`."""
    return DeduplicatedLog(spark, path, VALIDATED_SCHEMA)


def click_scores_table(spark: SparkSession, path: str) -> DeduplicatedLog:
    """Return the output table of `start_scoring`."""
    return DeduplicatedLog(
        spark, path, "log_pos bigint, clicked int, probability double"
    )


def hourly_rates_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of `start_hourly_rates`."""
    schema = "hour_start timestamp, n_valid bigint, n_rejected bigint, n_clicks bigint, rate double"
    return KeyedTable(spark, f"{path}/hours", schema, "hour_start")


def category_rates_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of `start_category_rates`."""
    schema = (
        "category string, n_rows bigint, n_clicks bigint, rate double, last_pos bigint"
    )
    return KeyedTable(spark, f"{path}/categories", schema, "category")


def start_ingest(spark: SparkSession, feed: Feed, path: str) -> StreamingQuery:
    """Append valid lines as typed rows and quarantine invalid lines with a rejection reason."""
    table = ingested_lines_table(spark, path)

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        table.admit(lines, batch_id, triage_click_lines, partition_by=["outcome"])

    return feed.start_batches(
        parse_positioned_lines(feed.lines(spark)), ingest_batch, table
    )


def start_scoring(
    spark: SparkSession, feed: Feed, model_path: str, path: str
) -> StreamingQuery:
    """Score each valid line with a saved model and append its click probability."""
    model = PipelineModel.load(model_path)
    table = click_scores_table(spark, path)

    def score_batch(lines: DataFrame, batch_id: int) -> None:
        table.admit(
            lines,
            batch_id,
            lambda new_lines: score_clicks(model, valid_impressions(new_lines)),
        )

    return feed.start_batches(_read_positioned_lines(spark, feed), score_batch, table)


def start_hourly_rates(spark: SparkSession, feed: Feed, path: str) -> StreamingQuery:
    """Maintain volume, rejects and click rate per UTC hour. Late files update their original hour."""
    schema = "log_pos bigint, hour_start timestamp, clicked int"
    event_log = DeduplicatedLog(spark, f"{path}/counted", schema)
    rates_table = hourly_rates_table(spark, path)
    micros = unix_micros("file_time")
    hour_start = timestamp_micros(micros - pmod(micros, MICROS_PER_HOUR)).alias(
        "hour_start"
    )

    def extract_events(lines: DataFrame) -> DataFrame:
        return parse_click_lines(lines).select("log_pos", hour_start, "clicked")

    def upsert_rates(lines: DataFrame, batch_id: int) -> None:
        event_log.admit(lines, batch_id, extract_events)
        increments = event_log.read(batch_id).select(
            "hour_start",
            col("clicked").isNotNull().cast("long").alias("n_valid"),
            col("clicked").isNull().cast("long").alias("n_rejected"),
            zeroifnull("clicked").alias("n_clicks"),
        )
        totals = _merge_stored_totals(
            rates_table, increments, n_valid=F.sum, n_rejected=F.sum, n_clicks=F.sum
        )
        rates_table.upsert(
            totals.withColumn("rate", try_divide("n_clicks", "n_valid")), batch_id
        )

    return feed.start_batches(
        _read_positioned_lines(spark, feed), upsert_rates, event_log
    )


def start_category_rates(
    spark: SparkSession, feed: Feed, path: str, feature: str = "c1"
) -> StreamingQuery:
    """Maintain row count, click count, click rate and latest log position per value of `feature`."""
    schema = "log_pos bigint, category string, clicked int"
    event_log = DeduplicatedLog(spark, f"{path}/counted", schema)
    rates_table = category_rates_table(spark, path)

    def extract_events(lines: DataFrame) -> DataFrame:
        category = to_category_string(feature).alias("category")
        return valid_impressions(lines).select("log_pos", category, "clicked")

    def upsert_rates(lines: DataFrame, batch_id: int) -> None:
        event_log.admit(lines, batch_id, extract_events)
        increments = event_log.read(batch_id).selectExpr(
            "category", "1 AS n_rows", "clicked AS n_clicks", "log_pos AS last_pos"
        )
        totals = _merge_stored_totals(
            rates_table, increments, n_rows=F.sum, n_clicks=F.sum, last_pos=F.max
        )
        rates_table.upsert(
            totals.withColumn("rate", col("n_clicks") / col("n_rows")), batch_id
        )

    return feed.start_batches(
        _read_positioned_lines(spark, feed), upsert_rates, event_log
    )


def _merge_stored_totals(
    table: KeyedTable, increments: DataFrame, **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Merge `increments` with the stored totals, returning only the affected keys."""
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    batch_totals = increments.groupBy(table.key).agg(*agg_exprs)
    stored_totals = (
        table.history()
        .join(batch_totals, table.key, "left_semi")
        .groupBy(table.key)
        .agg(*[max_by(name, "batch").alias(name) for name in agg_funcs])
    )
    return batch_totals.unionByName(stored_totals).groupBy(table.key).agg(*agg_exprs)


def _read_positioned_lines(spark: SparkSession, feed: Feed) -> DataFrame:
    return parse_positioned_lines(feed.lines(spark)).dropna(subset="log_pos")
