"""Ingest and subsample ad log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, size

from featureloom.functions import fields
from featureloom.operators.sampling import subsample_classes
from featureloom.sources.archive import restore_click_log, restore_lines
from featureloom.sources.click_log import (
    VALIDATED_SCHEMA,
    accepted_rows,
    read_click_log,
    parse_positioned_lines,
    triage_click_lines,
    write_click_log,
)
from featureloom.sources.tables import read_table
from featureloom.sources.text_files import number_lines, read_lines
from featureloom.workspace import materialize, scratch_path


def ingest_click_log(
    spark: SparkSession, log_path: str, output_path: str, positioned: bool = True
) -> DataFrame:
    """Ingest log files and return the accepted rows as a typed DataFrame.

    A single write produces the `outcome=accepted` and `outcome=quarantined` partitions, so each
    log position lands in exactly one of them. Redelivered lines that include a position are
    deduplicated. Lines without positions are numbered in file order.
    """
    if positioned:
        lines = parse_positioned_lines(spark.read.text(log_path)).distinct()
    else:
        lines = number_lines(read_lines(spark, log_path)).toDF("log_pos", "raw_line")
    triage_click_lines(lines).write.parquet(output_path, partitionBy="outcome")
    return read_ingested_log(spark, output_path)


def read_ingested_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the accepted rows written by `ingest_click_log`."""
    return accepted_rows(spark.read.schema(VALIDATED_SCHEMA).parquet(path))


def click_log_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the archived log and load it with `ingest_click_log`."""
    log_path = restore_click_log(read_table(spark, sf_dir, "ad_log_lines"))
    return ingest_click_log(spark, log_path, scratch_path(spark, "ad-log"))


def scan_click_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read valid lines from plain 40-field files. They have no position, so duplicates are kept."""
    return read_click_log(
        spark, restore_lines(read_table(spark, sf_dir, "ad_log_lines"))
    )


def split_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's field count, first and last field to detect truncated or merged lines."""
    parts = fields.split_fields("raw_line", "\t")
    return read_table(spark, sf_dir, "ad_log_lines").select(
        "log_pos",
        size(parts).alias("n_fields"),
        element_at(parts, 1).alias("first_field"),
        element_at(parts, -1).alias("last_field"),
    )


def click_class_subsample(
    spark: SparkSession,
    sf_dir: str,
    click_rate: float = 0.5,
    other_rate: float = 0.1,
    output_path: str | None = None,
) -> DataFrame:
    """Write a stratified sample of the log using per-class rates, and return the sampled rows."""
    impressions = read_table(spark, sf_dir, "ad_impressions")
    sample_df = subsample_classes(
        impressions, "log_pos", "clicked", click_rate, other_rate
    )
    sample_df = materialize(sample_df, "kept-rows")
    write_click_log(sample_df, output_path or scratch_path(spark, "ad-log-sample"))
    return sample_df.select("log_pos", "clicked", "weight")
