"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from featureloom.functions import ColumnOrName, as_column
from featureloom.sources.storage import exists, list_names
from featureloom.workspace import materialize, write_table, temporary_tables

MAX_BROADCAST_BYTES = 64 << 20
WORD = r"[^\x20\x09-\x0D]+"

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Materialize `rows` in the shared directory and clean up the resulting shuffle files.

    A multi-step job then needs disk space for its largest step rather than for all steps combined.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_FREE_SHUFFLE_FILES)
    conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        return materialize(rows, name)
    finally:
        conf.set(_FREE_SHUFFLE_FILES, previous_value)


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a previous run's completed table from `folder`, or compute and write it.

    Each attempt uses its own subdirectory, so partial output is never read or deleted.
    """
    attempt_ids = [name.removeprefix("attempt-") for name in list_names(spark, folder)]
    last_attempt = max(map(int, filter(str.isdecimal, attempt_ids)), default=0)
    if exists(spark, f"{folder}/attempt-{last_attempt}/_SUCCESS"):
        return spark.read.parquet(f"{folder}/attempt-{last_attempt}")
    with temporary_tables(spark):
        return write_table(compute(), f"{folder}/attempt-{last_attempt + 1}")


def broadcast_if_small(table: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size is within the limit.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    row_bytes = sum(map(_estimate_field_bytes, table.schema), lit(16))
    (total_bytes,) = table.agg(F.sum(row_bytes)).first()
    limit = MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    return broadcast(table) if (total_bytes or 0) <= limit else table


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return 16 + zeroifnull(octet_length(field.name)).cast("long")
    if isinstance(field.dataType, ArrayType):
        element_type = field.dataType.elementType
        element_bytes = (
            17 + 8 * len(element_type) if isinstance(element_type, StructType) else 9
        )
        return 24 + element_bytes * zeroifnull(array_size(field.name)).cast("long")
    return lit(8)


def hash_sample(rows: DataFrame, n_rows: int, limit: int, key: Column) -> DataFrame:
    """Deterministically sample the `limit` rows, out of `n_rows`, with the lowest 64-bit hash `key`.

    A prefilter keeps about twice that many rows to bound the input to the final top-k selection.
    """
    normalized_hash = shiftrightunsigned(key, 11) / lit(2.0**53)
    return (
        rows.filter(normalized_hash < (2 * limit + 50) / max(n_rows, 1))
        .orderBy(normalized_hash)
        .limit(limit)
    )


def text_bytes(text: ColumnOrName) -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return coalesce(as_column(text), lit("")).cast("binary")


def document_version(documents: DataFrame) -> Column:
    """Return a hash that distinguishes texts whose `doc_id` is the same or null."""
    return xxhash64(documents["doc_id"].cast("long"), text_bytes(documents["text"]))


def document_join_condition(documents: DataFrame, results_df: DataFrame) -> Column:
    """Build the condition joining documents to a materialized table on `doc_id` and `version`."""
    return documents["doc_id"].eqNullSafe(results_df["doc_id"]) & (
        document_version(documents) == results_df["version"]
    )
