"""Partitioned Parquet tables with atomic, idempotent micro-batch writes.

Each batch is written to its own partitions and then committed with an empty marker file. Readers
see only committed partitions, and a committed batch is never rewritten, so a job can be stopped
and restarted at any point. Nothing is overwritten or deleted. Only one stream may write to a
table at a time, with increasing batch IDs.
"""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from featureloom.operators.sizing import create_literal_df
from featureloom.sources.key_ranges import assign_key_range, get_affected_ranges
from featureloom.sources.storage import create_marker, exists, list_names
from featureloom.workspace import materialize, temporary_tables


def read_partitions(
    spark: SparkSession, path: str, folders: Sequence[str], schema: str
) -> DataFrame:
    """Read the given partition directories without listing the rest of the table."""
    if not folders:
        return create_literal_df(spark, [], schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(*folders)
    return df.drop("attempt")


class BatchLog:
    """An append-only table. Reads include each row's batch ID in the `batch` column."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def partition_of(self, batch: int) -> str | None:
        """Return the relative partition path of a batch's committed attempt, or None."""
        attempts = list_names(self.spark, f"{self.path}/_commits/{batch}")
        return f"batch={batch}/attempt={attempts[0]}" if attempts else None

    def has(self, batch: int) -> bool:
        """Return whether a batch is committed."""
        return self.partition_of(batch) is not None

    def append(
        self,
        rows: DataFrame,
        batch: int,
        inner_cols: Sequence[str] = (),
        outer_cols: Sequence[str] = (),
    ) -> None:
        """Append a batch idempotently, with optional partition columns below or above its own."""
        if not self.has(batch):
            attempt_id = f"x{uuid.uuid4().hex}"
            rows = rows.withColumns({"batch": lit(batch), "attempt": lit(attempt_id)})
            rows.write.parquet(
                self.path, "append", [*outer_cols, "batch", "attempt", *inner_cols]
            )
            create_marker(self.spark, f"{self.path}/_commits/{batch}/{attempt_id}")

    def read(self, batch: int | None = None) -> DataFrame:
        """Read one committed batch, or all of them if `batch` is None."""
        batch_ids = _list_batch_ids(self.spark, self.path) if batch is None else [batch]
        folders = list(
            filter(
                None, (self.folder_of(batch_id, self.path) for batch_id in batch_ids)
            )
        )
        return read_partitions(
            self.spark, self.path, folders, f"{self.schema}, batch bigint"
        )

    def folder_of(self, batch: int, parent_dir: str) -> str | None:
        """Return a batch's committed directory under `parent_dir`, or None if there is none."""
        folder = (
            f"{parent_dir}/{partition}"
            if (partition := self.partition_of(batch))
            else None
        )
        return folder if folder and exists(self.spark, folder) else None


def _list_batch_ids(spark: SparkSession, folder: str) -> list[int]:
    return _list_partition_values(spark, folder, "batch")


def _list_partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    parts = (name.partition("=") for name in list_names(spark, folder))
    return sorted(int(value) for name, _, value in parts if name == column)


class KeyedTable:
    """A merge-on-read table in which an upsert replaces all rows for the keys in the batch.

    With `rows_per_range`, the table is range-partitioned on its integer key, and a batch reads and
    writes only the affected ranges. A batch is normally appended as a delta. A range that already
    has `max_deltas` deltas is compacted into a full snapshot instead, which keeps reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        max_deltas: int = 16,
        rows_per_range: int | None = None,
    ):
        self.log = BatchLog(spark, path, schema)
        self.key = key
        self.max_deltas = max_deltas
        self.rows_per_range = rows_per_range

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Upsert a batch unless it is already committed."""
        if self.log.has(batch):
            return
        with temporary_tables(rows.sparkSession):
            changes = materialize(rows, "changes")
            range_col = self._key_range(changes)
            active_dirs = {
                n: self._live_folders([n])
                for n in get_affected_ranges(changes, range_col)
            }
            snapshot_ranges = [
                n
                for n, folders in active_dirs.items()
                if not 0 < len(folders) <= self.max_deltas
            ]
            if dirs_to_compact := [
                folder
                for range_id in snapshot_ranges
                for folder in active_dirs[range_id]
            ]:
                unchanged_df = self._current(dirs_to_compact).join(
                    changes, self.key, "left_anti"
                )
                changes = changes.unionByName(unchanged_df)
            changes = changes.select(
                "*", range_col, range_col.isin(snapshot_ranges).alias("whole")
            )
            self.log.append(
                changes.hint("rebalance", "key_range"), batch, ["whole"], ["key_range"]
            )

    def read(self) -> DataFrame:
        """Read the latest rows for each key."""
        return self._current(self._live_folders(self._all_ranges()))

    def history(self, keys: DataFrame | None = None) -> DataFrame:
        """Read current rows and uncompacted older versions, with their `batch`, without a join.

        If keys are given, only their ranges are read.
        """
        range_ids = (
            self._all_ranges()
            if keys is None
            else get_affected_ranges(keys, self._key_range(keys))
        )
        return self._read(self._live_folders(range_ids))

    def superseded_folders(self) -> list[str]:
        """List directories that new readers no longer need and a retention policy may delete."""
        superseded_dirs = []
        for range_id in self._all_ranges():
            range_dir = self._range_folder(range_id)
            active_dirs = self._live_folders([range_id])
            for batch in (
                _list_batch_ids(self.log.spark, range_dir) if active_dirs else []
            ):
                if active_dirs[0].startswith(f"{range_dir}/batch={batch}/"):
                    break
                superseded_dirs.append(f"{range_dir}/batch={batch}")
        return superseded_dirs

    def _key_range(self, rows: DataFrame) -> Column:
        if self.rows_per_range is None:
            return lit(0).alias("key_range")
        return assign_key_range(rows, self.key, self.log.path, self.rows_per_range)

    def _all_ranges(self) -> list[int]:
        return _list_partition_values(self.log.spark, self.log.path, "key_range")

    def _range_folder(self, range_id: int) -> str:
        return f"{self.log.path}/key_range={range_id}"

    def _live_folders(self, range_ids: Iterable[int]) -> list[str]:
        """List the directories of each range's latest full snapshot and subsequent deltas."""
        spark, active_dirs = self.log.spark, []
        for range_dir in map(self._range_folder, range_ids):
            for batch in reversed(_list_batch_ids(spark, range_dir)):
                if folder := self.log.folder_of(batch, range_dir):
                    active_dirs.append(f"{folder}/{list_names(spark, folder)[0]}")
                    if _is_full_snapshot(active_dirs[-1]):
                        break
        return active_dirs[::-1]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.log.schema}, batch bigint"
        return read_partitions(self.log.spark, self.log.path, folders, schema).drop(
            "key_range", "whole"
        )

    def _current(self, folders: Sequence[str]) -> DataFrame:
        df = self._read(folders)
        if delta_dirs := [
            folder for folder in folders if not _is_full_snapshot(folder)
        ]:
            latest_batches = (
                self._read(delta_dirs)
                .groupBy(self.key)
                .agg(F.max("batch").alias("latest"))
            )
            joined_df = df.join(materialize(latest_batches, "latest"), self.key, "left")
            df = joined_df.filter("latest IS NULL OR latest = batch").select(df.columns)
        return df.drop("batch")


def _is_full_snapshot(folder: str) -> bool:
    return folder.endswith("/whole=true")
