"""Read forum exports: multiline CSV files with ID, title, HTML content and tags."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    regexp_extract,
    rtrim,
    struct,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType, StructType

from featureloom.functions.fields import parse_csv_record, pushdown_barrier, parse_value
from featureloom.sources.text_files import read_csv_records

POST_SCHEMA = (
    StructType()
    .add("post_id", LongType())
    .add("title", StringType())
    .add("content_html", StringType())
    .add("tags", StringType())
)
VERSION_TYPE = "struct<file_micros: bigint, file_id: bigint, record_no: bigint>"
_EXPORT_NAME_PATTERN = r"/export_(-?[0-9]+)_(-?[0-9]+)\.csv\z"


def export_file_name(file_id: Column, file_time: Column) -> Column:
    """Encode an export's ID and timestamp in its file name, so that copies preserve them."""
    return format_string("export_%d_%d.csv", file_id, unix_micros(file_time))


def parse_export_id(file_path: Column) -> Column:
    """Extract the export ID from a file name, or null if the name does not match the pattern."""
    return parse_value(regexp_extract(file_path, _EXPORT_NAME_PATTERN, 1), LongType())


def record_version() -> Column:
    """Build a version struct that orders records by export timestamp, export ID and record number.

    If the file name has no timestamp and ID, fall back to the modification time and a path hash.
    """
    path = col("file_path")
    export_micros = parse_value(
        regexp_extract(path, _EXPORT_NAME_PATTERN, 2), LongType()
    )
    return struct(
        coalesce(export_micros, unix_micros("file_modified")).alias("file_micros"),
        coalesce(parse_export_id(path), xxhash64(path)).alias("file_id"),
        col("record_no").cast("long").alias("record_no"),
    )


def parse_posts(records: DataFrame, *extra_cols: Column) -> DataFrame:
    """Parse a batch or stream of raw `record` values into typed posts, plus any extra columns.

    Only records with four well-formed fields and an integer ID are kept, which also drops headers.
    An unterminated quoted record that ends in a comma is dropped as truncated before its last field.
    """
    record = rtrim("record", lit("\r"))
    complete_df = records.filter(
        col("terminated") | ~(record.startswith('"') & record.endswith(","))
    )
    split_df = complete_df.withColumn(
        "fields", pushdown_barrier(parse_csv_record(record, POST_SCHEMA.names))
    )
    columns = [
        parse_value(f"fields.{field.name}", field.dataType).alias(field.name)
        for field in POST_SCHEMA
    ]
    return split_df.select(*columns, *extra_cols).filter(col("post_id").isNotNull())


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read posts from export files of any size."""
    return parse_posts(read_csv_records(spark, path))
