"""Restore raw input files from archive tables for a backfill.

The text is written back unchanged, including malformed lines and duplicates, so file-based jobs
read exactly the original input. Each restore returns a new directory in shared scratch storage.
"""

import math
import re
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_extract

from featureloom.sources.click_log import format_positioned_line
from featureloom.sources.posts import export_file_name
from featureloom.sources.storage import create_marker
from featureloom.workspace import scratch_path


def restore_lines(lines: DataFrame, min_files: int = 1) -> str:
    """Write `raw_line` in stored order, without a shuffle, for jobs that parse lines independently."""
    output_dir = scratch_path(lines.sparkSession, "lines")
    writer = lines.select("raw_line").write
    if min_files > 1:
        writer = writer.option(
            "maxRecordsPerFile", math.ceil(lines.count() / min_files)
        )
    writer.text(output_dir)
    return output_dir


def restore_line_files(lines: DataFrame) -> str:
    """Write lines partitioned by `file_id` and sorted by `line_no`.

    Large files are split into consecutive part files so that tasks can write them in parallel.
    """
    output_dir = scratch_path(lines.sparkSession, "files")
    sorted_df = lines.orderBy("file_id", "line_no").select("file_id", "raw_line")
    sorted_df.write.partitionBy("file_id").text(output_dir)
    return output_dir


def restored_file_id(file_path: Column) -> Column:
    """Extract `file_id` from the path of a part file written by `restore_line_files`."""
    return regexp_extract(file_path, r"/file_id=(-?[0-9]+)/[^/]+\z", 1).cast("long")


def restore_click_log(lines: DataFrame, min_files: int = 1) -> str:
    """Write ad log lines, each prefixed with its log position and file timestamp."""
    line = format_positioned_line(
        col("log_pos"), _to_utc_timestamp("file_time"), col("raw_line")
    )
    return restore_lines(lines.select(line.alias("raw_line")), min_files)


def restore_exports(exports: DataFrame) -> str:
    """Write each `file_text` as one file, byte for byte.

    Spark's text writer appends a separator to every row, which would mask a truncated file, so
    the tasks write the files directly. Each file is written to a temporary path and renamed once
    complete, which makes task failures and retries safe.
    """
    output_dir = scratch_path(exports.sparkSession, "exports")
    create_marker(exports.sparkSession, f"{output_dir}/_STARTED")
    output_uri = re.sub(r"\As3[an]:", "s3:", quote(output_dir, safe=":/@"))

    def write_files(batches):
        file_system, root = FileSystem.from_uri(output_uri)
        for batch in batches:
            for name, content in zip(*batch.columns):
                temp_path = f"{root}/_{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                file_system.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    name = export_file_name(col("file_id"), _to_utc_timestamp("file_time"))
    files = exports.select(name.alias("name"), "file_text")
    files.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
    return output_dir


def _to_utc_timestamp(column_name: str) -> Column:
    return concat(col(column_name).cast("string"), lit("Z")).cast("timestamp")
