"""Data quality reporting and quarantine for raw input lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from featureloom.operators.sizing import union_all
from featureloom.sources.click_log import validate_click_lines
from featureloom.sources.passengers import (
    LABELED_SCHEMA,
    UNLABELED_SCHEMA,
    validate_passenger_lines,
)
from featureloom.sources.tables import read_table
from featureloom.workspace import scratch_path, write_table

PASSENGER_LAYOUTS = {
    "labeled_lines": LABELED_SCHEMA,
    "unlabeled_lines": UNLABELED_SCHEMA,
}
AD_LOG = "ad_log_lines"


def _with_status(source: str, lines_df: DataFrame) -> DataFrame:
    if source == AD_LOG:
        validated_df = validate_click_lines(lines_df)
        location_exprs = ["bigint(NULL) AS file_id", "log_pos AS position"]
    else:
        validated_df = validate_passenger_lines(lines_df, PASSENGER_LAYOUTS[source])
        location_exprs = ["file_id", "line_no AS position"]
    return validated_df.selectExpr(
        f"'{source}' AS source", *location_exprs, "status", "raw_line"
    )


def quarantine_lines(
    tables: Mapping[str, DataFrame], quarantine_path: str
) -> DataFrame:
    """Quarantine invalid lines with their location and status, and count all lines by status.

    Validation runs once: the valid count is the Parquet metadata row count minus rejected lines.
    """
    validated_df = union_all(
        _with_status(source, lines_df) for source, lines_df in tables.items()
    )
    rejected_df = write_table(
        validated_df.filter(col("status") != "ok"), quarantine_path
    )
    count_deltas_df = rejected_df.selectExpr(
        "source", "stack(2, status, 1L, 'ok', -1L) AS (status, n)"
    )
    total_dfs = [
        lines_df.selectExpr(f"'{source}' AS source", "'ok' AS status", "count(*) AS n")
        for source, lines_df in tables.items()
    ]
    by_status = union_all([count_deltas_df, *total_dfs]).groupBy("source", "status")
    return by_status.agg(F.sum("n").alias("n_lines")).filter(col("n_lines") > 0)


def rejected_lines_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count passenger and ad log lines by source and status (`ok` or the rejection reason)."""
    tables = {
        name: read_table(spark, sf_dir, name) for name in [*PASSENGER_LAYOUTS, AD_LOG]
    }
    return quarantine_lines(tables, scratch_path(spark, "quarantine"))
