"""Read CSV exports of forum posts and build training tables from them."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, size

from featureloom.functions.fields import split_fields
from featureloom.operators.tags import build_training_rows
from featureloom.sources.archive import restore_exports
from featureloom.sources.posts import parse_export_id, read_posts
from featureloom.sources.storage import require_path_absent
from featureloom.sources.tables import read_stop_words, read_table
from featureloom.sources.text_files import read_lines
from featureloom.workspace import (
    materialize,
    scratch_path,
    write_table,
    temporary_tables,
)

logger = logging.getLogger(__name__)

# Record and field delimiters for a CSV file in which every field is quoted.
RECORD_DELIMITER, FIELD_DELIMITER = '"\n"', '","'


def _restore_export_folder(spark: SparkSession, sf_dir: str) -> str:
    return restore_exports(read_table(spark, sf_dir, "post_files"))


def build_training_table(
    spark: SparkSession,
    exports_path: str,
    output_path: str,
    stop_words: Collection[str],
    thorough: bool = False,
) -> DataFrame:
    """Write one row per post and tag to `rows`, and duplicate post ids to `repeated_ids`.

    Records that share an id are all kept, each with its own tags, so check the duplicate report.
    `thorough` enables full HTML parsing and English tokenization.
    """
    require_path_absent(spark, output_path)
    with temporary_tables(spark):
        posts_df = materialize(read_posts(spark, exports_path), "posts")
        id_counts_df = posts_df.groupBy("post_id").agg(count("*").alias("n_records"))
        report_path = f"{output_path}/repeated_ids"
        if n_duplicate_ids := write_table(
            id_counts_df.filter("n_records > 1"), report_path
        ).count():
            logger.warning(
                "%d post ids occur more than once; see %s", n_duplicate_ids, report_path
            )
        return write_table(
            build_training_rows(posts_df, stop_words, thorough), f"{output_path}/rows"
        )


def tag_training_table(
    spark: SparkSession, sf_dir: str, thorough: bool = False
) -> DataFrame:
    """Run `build_training_table` on the archived exports and return the training rows."""
    exports_path = _restore_export_folder(spark, sf_dir)
    output_path = scratch_path(spark, "tag-rows")
    return build_training_table(
        spark, exports_path, output_path, read_stop_words(spark, sf_dir), thorough
    )


def parsed_tag_training_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the tag training table with full HTML parsing and English tokenization."""
    return tag_training_table(spark, sf_dir, thorough=True)


def scan_multiline_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the complete post records from the export files, preserving their text verbatim."""
    return read_posts(spark, _restore_export_folder(spark, sf_dir))


def scan_delimited_records(
    spark: SparkSession,
    sf_dir: str,
    record_delimiter: str = RECORD_DELIMITER,
    field_delimiter: str = FIELD_DELIMITER,
) -> DataFrame:
    """Split the export files on a delimiter, ignoring quoting, and count each record's fields."""
    records_df = read_lines(
        spark, _restore_export_folder(spark, sf_dir), record_delimiter
    )
    return records_df.select(
        parse_export_id(col("file_path")).alias("file_id"),
        col("raw_line").alias("record_text"),
        size(split_fields("raw_line", field_delimiter)).alias("n_fields"),
    )
