"""Persist intermediate results to shared cluster storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from featureloom.sources.storage import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_temp_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    A local session without the setting gets a temporary folder. A cluster must name one, since
    its executors do not share a disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        sc.setCheckpointDir(configured_dir or _create_temporary_folder(sc.master))
    return sc.getCheckpointDir()


def _create_temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="featureloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and read it back. Fails if the path exists."""
    df.write.parquet(path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute `df` once by writing it to a table in the shared directory, and return that table.

    Besides truncating lineage, this makes the result safe to join to a large, skewed table. Spark
    knows its actual size and broadcasts it only below the broadcast threshold. Above that it is a
    plain scan, so adaptive query execution can split the skewed keys on the other side, which it
    cannot do when joining to an aggregate.
    """
    path = scratch_path(df.sparkSession, name)
    materialized_df = write_table(df, path)
    _scoped_temp_paths.get([]).append(path)
    return materialized_df


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that `materialize` created within this context.

    Intended for steps that write their own output, such as a whole job or a streaming micro-batch.
    """
    token = _scoped_temp_paths.set(temp_paths := [])
    try:
        yield
    finally:
        _scoped_temp_paths.reset(token)
        for path in temp_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage, preserving the partitioning and row order that seeded model fits need."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
