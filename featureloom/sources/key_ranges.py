"""Range partitioning on an integer key, so that a batch reads only the partitions it affects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, percentile_approx, shiftright

from featureloom.sources.storage import create_marker, list_names

MIN_RANGE_BITS, MAX_RANGE_BITS = 10, 63


def assign_key_range(
    df: DataFrame, key: str, path: str, rows_per_range: int | None = None
) -> Column:
    """Return the `key_range` partition column for an integer key of the table at `path`.

    The range width is estimated from the first non-empty batch, persisted and never changed. It is
    sized to hold about `rows_per_range` of that batch's rows, or all of them by default.
    """
    spark = df.sparkSession
    metadata_dir = f"{path}/_range_bits"
    if not list_names(spark, metadata_dir):
        n_rows, quartiles = df.agg(
            count(key), percentile_approx(key, [0.25, 0.75])
        ).first()
        if n_rows:
            width = (
                2 * (quartiles[1] - quartiles[0]) * (rows_per_range or n_rows) // n_rows
            )
            bits = min(max(width.bit_length(), MIN_RANGE_BITS), MAX_RANGE_BITS)
            create_marker(spark, f"{metadata_dir}/{bits}")
    [bits] = list_names(spark, metadata_dir) or [MAX_RANGE_BITS]
    return shiftright(key, int(bits)).alias("key_range")


def get_affected_ranges(df: DataFrame, range_col: Column) -> list[int]:
    """Return the distinct non-null range IDs in a batch, sorted."""
    return sorted(
        range_id for (range_id,) in df.select(range_col).dropna().distinct().collect()
    )
