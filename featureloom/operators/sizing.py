"""Size checks and parallelism."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featureloom.workspace import materialize

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
# Model training uses one task up to SMALL_FIT_ROWS rows, and at most MAX_FIT_TASK_ROWS per task.
SMALL_FIT_ROWS, MAX_FIT_TASK_ROWS = 4_000, 500_000


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising an error instead of truncating if there are more than `limit`."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but found more")
    return rows


def find_hot_keys(df: DataFrame, key_col: str, limit: int) -> DataFrame | None:
    """Return keys with more than `limit` rows and their `count`, or None if there are none."""
    hot_keys = materialize(
        df.groupBy(key_col).count().where(col("count") > limit), "hot-keys"
    )
    return None if hot_keys.isEmpty() else hot_keys


def get_partition_count(n_rows: int, rows_per_partition: int) -> int:
    """Return the number of partitions needed at the given partition size (at least one)."""
    return max(1, math.ceil(n_rows / rows_per_partition))


def get_training_partition_count(n_rows: int) -> int:
    """Return the number of partitions to use for model training.

    Seeded fits depend on partitioning, so the count must be independent of cluster size. It grows
    with the square root of the row count until partitions reach their size limit, then linearly.
    """
    sqrt_partitions = math.ceil(math.sqrt(n_rows / SMALL_FIT_ROWS))
    return max(sqrt_partitions, get_partition_count(n_rows, MAX_FIT_TASK_ROWS))


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a parameter grid, that needs no Python worker to read."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to limit repeated plan analysis."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs, such as grid search fits, concurrently.

    Jobs inherit the caller's job properties and `temporary_tables` context.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
