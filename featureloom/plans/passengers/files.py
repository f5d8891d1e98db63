"""Ingestion and data quality checks for passenger CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from featureloom.functions.fields import is_valid_csv_record
from featureloom.sources.archive import (
    restore_line_files,
    restore_lines,
    restored_file_id,
)
from featureloom.sources.passengers import (
    LABELED_SCHEMA,
    UNLABELED_SCHEMA,
    read_passengers,
    cast_passenger_fields,
)
from featureloom.sources.tables import read_table
from featureloom.sources.text_files import drop_headers, get_header_lines, read_lines


def _read_labeled_file_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    csv_dir = restore_line_files(read_table(spark, sf_dir, "labeled_lines"))
    return read_lines(spark, csv_dir).withColumn(
        "file_id", restored_file_id(col("file_path"))
    )


def scan_labeled_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read valid training records from the labeled CSV files, with typed columns and titles."""
    csv_dir = restore_lines(read_table(spark, sf_dir, "labeled_lines"))
    return read_passengers(spark, csv_dir, LABELED_SCHEMA)


def scan_unlabeled_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read valid records from the unlabeled CSV files for scoring."""
    csv_dir = restore_lines(read_table(spark, sf_dir, "unlabeled_lines"))
    return read_passengers(spark, csv_dir, UNLABELED_SCHEMA)


def scan_text_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every raw line of the labeled files with its file ID."""
    return _read_labeled_file_lines(spark, sf_dir).select("file_id", "raw_line")


def first_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the header line of each labeled file, for checking schema consistency."""
    return get_header_lines(_read_labeled_file_lines(spark, sf_dir), "file_id")


def drop_header_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the labeled files, dropping every line that matches its own file's header."""
    return drop_headers(_read_labeled_file_lines(spark, sf_dir), "file_id").select(
        "file_id", "raw_line"
    )


def filter_field_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return labeled lines and their positions where the field count and quoting are valid."""
    lines = read_table(spark, sf_dir, "labeled_lines")
    return lines.filter(is_valid_csv_record("raw_line", len(LABELED_SCHEMA)))


def cast_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast all twelve fields of the well-formed labeled lines to the passenger table schema."""
    return cast_passenger_fields(
        read_table(spark, sf_dir, "labeled_lines"), LABELED_SCHEMA
    )


def default_empty_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Default missing ages and fares to zero, with flags to distinguish them from source zeros."""
    return cast_columns(spark, sf_dir).select(
        "passenger_id",
        zeroifnull("age").alias("age"),
        col("age").isNull().alias("age_defaulted"),
        zeroifnull("fare").alias("fare"),
        col("fare").isNull().alias("fare_defaulted"),
    )
