"""Streaming updates to the tag training table from incoming forum exports."""

import re
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode_outer, lit
from pyspark.sql.streaming import StreamingQuery

from featureloom.functions.text import split_tags
from featureloom.operators.ordering import top_k
from featureloom.operators.tags import (
    TRAINING_COLUMNS,
    TRAINING_SCHEMA,
    build_training_rows,
    with_clean_text,
)
from featureloom.sources.batch_tables import BatchLog, KeyedTable
from featureloom.sources.posts import VERSION_TYPE, parse_posts, record_version
from featureloom.sources.text_files import (
    FILE_METADATA,
    WHOLE_FILE_BYTES,
    read_csv_records,
    split_file_records,
)
from featureloom.streaming.feed import Feed
from featureloom.workspace import materialize, temporary_tables

_GLOB_SIGN = re.compile(r"[\[\]{}*?\\]")


def start_post_stream(
    spark: SparkSession,
    feed: Feed,
    take: Callable[[DataFrame, int], None],
    table: BatchLog,
) -> StreamingQuery:
    """Parse each micro-batch of exports into posts with a `version` and pass them to `take`.

    Small `.csv` files with no glob characters in their names are read inline by the stream, which
    avoids a second file lookup. For other files the stream holds only the path. These go through
    the batch reader, which decompresses files and can split a large export across many tasks.
    """

    def process_batch(files: DataFrame, batch_id: int) -> None:
        paths_df = (
            files.select("path")
            .dropna()
            .coalesce(spark.sparkContext.defaultParallelism)
        )
        paths = sorted(
            {_GLOB_SIGN.sub(r"\\\g<0>", row.path) for row in paths_df.collect()}
        )
        inline_files = files.filter(col("path").isNull())
        # Spark lists all files in the batch again for each name that contains a glob character.
        if any(map(_GLOB_SIGN.search, paths)):
            inline_files = inline_files.dropDuplicates(["file_path"])
        records = split_file_records(inline_files)
        with temporary_tables(spark):
            if paths:
                records = read_csv_records(spark, paths).unionByName(records)
            take(parse_posts(records, record_version().alias("version")), batch_id)

    file_stream = feed.files(spark)
    file_name = col("_metadata.file_name")
    is_plain_csv = file_name.endswith(".csv") & ~file_name.rlike(_GLOB_SIGN.pattern)
    is_inline = is_plain_csv & (col("_metadata.file_size") <= WHOLE_FILE_BYTES)
    inline_stream = file_stream.filter(is_inline).selectExpr(
        *FILE_METADATA, "string(content) AS value"
    )
    combined_stream = inline_stream.unionByName(
        file_stream.filter(~is_inline).select("path"), allowMissingColumns=True
    )
    return feed.start_batches(combined_stream, process_batch, table)


def training_rows_table(spark: SparkSession, path: str) -> BatchLog:
    """Return the table that `start_training_table` writes to."""
    return BatchLog(spark, path, TRAINING_SCHEMA)


def start_training_table(
    spark: SparkSession, feed: Feed, stop_words: Collection[str], path: str
) -> StreamingQuery:
    """Start a query that appends training rows for each incoming export."""
    table = training_rows_table(spark, path)

    def append_batch(posts: DataFrame, batch_id: int) -> None:
        table.append(build_training_rows(posts, stop_words), batch_id)

    return start_post_stream(spark, feed, append_batch, table)


class TagTable:
    """A persisted training table, upserted with the latest record of each post.

    Each row stores the version of its source record, and an untagged post keeps one tombstone row
    that is hidden from reads. This lets the table detect stale records regardless of arrival
    order. The table is range-partitioned by `post_id`, and each batch reads and compacts only the
    affected partitions.
    """

    STARTING_BATCH = -1

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stop_words: Collection[str],
        rows_per_range: int = 200_000,
    ):
        schema = f"{TRAINING_SCHEMA}, version {VERSION_TYPE}"
        self.spark, self.stop_words = spark, stop_words
        self._table = KeyedTable(
            spark, path, schema, "post_id", rows_per_range=rows_per_range
        )

    def start_from(self, posts: DataFrame) -> None:
        """Run the one-time initial load. Its rows have no version, so any export supersedes them."""
        training_rows = build_training_rows(posts, self.stop_words)
        unversioned_rows = training_rows.withColumn(
            "version", lit(None).cast(VERSION_TYPE)
        )
        self._table.upsert(unversioned_rows, self.STARTING_BATCH)

    def merge(self, posts: DataFrame, batch: int) -> None:
        """Upsert the latest version of each post, dropping stale records before text cleaning."""
        latest_posts = materialize(
            top_k(posts, ["post_id"], [desc("version")], 1), "newest-posts"
        )
        stale_posts = (
            self._table.history(latest_posts)
            .join(latest_posts.selectExpr("post_id", "version AS offered"), "post_id")
            .filter("offered <= version")
        )
        updates = latest_posts.join(
            stale_posts.select("post_id").distinct(), "post_id", "left_anti"
        )
        training_rows = with_clean_text(updates, self.stop_words).withColumn(
            "tag", explode_outer(split_tags("tags"))
        )
        self._table.upsert(training_rows.select(*TRAINING_COLUMNS, "version"), batch)

    def follow(self, feed: Feed) -> StreamingQuery:
        """Start a query that merges exports as they arrive in the landing directory."""
        return start_post_stream(self.spark, feed, self.merge, self._table.log)

    def superseded_folders(self) -> list[str]:
        """List directories superseded by a newer copy of their key range. These can be deleted."""
        return self._table.superseded_folders()

    def read(self) -> DataFrame:
        """Return the current training rows, excluding tombstones."""
        return (
            self._table.read().filter(col("tag").isNotNull()).select(*TRAINING_COLUMNS)
        )
