"""Read text files as lines, delimited records or multiline CSV records."""

from codecs import BOM_UTF8

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    count,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    rtrim,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from featureloom.functions.fields import split_csv_records
from featureloom.operators.ordering import with_running_totals
from featureloom.workspace import materialize

# Files up to this size are split into records by one task each, with no shuffle.
WHOLE_FILE_BYTES = 32 * 2**20

_FILE_COLUMNS = ("file_path", "file_modified")
FILE_METADATA = (
    "_metadata.file_path",
    "_metadata.file_modification_time AS file_modified",
)


def read_lines(
    spark: SparkSession, path: str, delimiter: str | None = None
) -> DataFrame:
    """Read one row per line or delimited record, with columns `raw_line`, `file_path` and `place`.

    `place` is a sort key that gives the read order within a file and across a directory's numbered
    part files. A byte-order mark is stripped at the start of a file and kept as text elsewhere.
    """
    lines = spark.read.text(path, lineSep=delimiter, recursiveFileLookup=True)
    sort_key = struct(
        length("_metadata.file_name").alias("name_length"),
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    keyed_df = lines.select("value", "_metadata.file_path", sort_key)
    return keyed_df.toDF("raw_line", "file_path", "place")


def number_lines(lines: DataFrame) -> DataFrame:
    """Return a zero-based `position` and `raw_line` for `read_lines` output, in file path order.

    Only the per-block line counts are sorted. The lines are materialized first, because Spark
    might split the files into different blocks if it read them again.
    """
    block_keys = ["file_path", "file_block_start"]
    materialized_df = materialize(
        lines.select("raw_line", "file_path", "place.*"), "lines"
    )
    block_counts = materialized_df.groupBy(block_keys).agg(
        count("*").alias("n"), F.max("row").alias("last_row")
    )
    block_ends = materialize(
        with_running_totals(block_counts, block_keys, ["n"]), "block-ends"
    )
    position = col("running_n") - 1 - (col("last_row") - col("row"))
    return materialized_df.join(block_ends, block_keys).select(
        position.alias("position"), "raw_line"
    )


def get_header_lines(lines: DataFrame, file_key: str = "file_path") -> DataFrame:
    """Return the first line of each file in `read_lines` output as `header`."""
    first_blocks = lines.filter(col("place.file_block_start") == 0)
    return first_blocks.groupBy(file_key).agg(
        min_by("raw_line", "place").alias("header")
    )


def drop_headers(lines: DataFrame, file_key: str = "file_path") -> DataFrame:
    """Remove every line that equals the first line of its own file."""
    headers = materialize(get_header_lines(lines, file_key), "headers")
    joined_df = lines.join(headers, file_key)
    return joined_df.filter(col("raw_line") != col("header")).select(lines.columns)


def read_csv_records(
    spark: SparkSession, path: str | list[str], whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read raw records from CSV files whose quoted fields may contain newlines.

    Returns `file_path`, `file_modified`, `record_no` (zero-based), `record` and `terminated`
    (whether it ended with a newline). Spark's multiline reader uses one task per file regardless
    of size and accepts a record truncated inside quotes. This reader processes large files in
    parallel blocks and drops such records.
    """
    is_large = col("_metadata.file_size") > whole_file_bytes
    small_files = spark.read.text(path, wholetext=True).filter(~is_large)
    records = split_file_records(small_files.selectExpr(*FILE_METADATA, "value"))
    large_files = spark.read.text(path, lineSep="\n").filter(is_large)
    return (
        records
        if large_files.isEmpty()
        else records.unionByName(_assemble_multiline_records(large_files))
    )


def split_file_records(files: DataFrame) -> DataFrame:
    """Split whole-file rows (`FILE_METADATA` and `value`) into records as in `read_csv_records`."""
    records = posexplode(split_csv_records("value", keep_ends=True)).alias(
        "record_no", "record"
    )
    return (
        files.select(*_FILE_COLUMNS, records)
        .withColumn("terminated", col("record").endswith("\n"))
        .withColumn("record", rtrim("record", lit("\n")))
    )


def _assemble_multiline_records(files: DataFrame) -> DataFrame:
    """Merge lines into records. A line ends a record if the file's running quote count is even."""
    lines = files.selectExpr(
        *FILE_METADATA,
        "_metadata.file_size",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS row",
        "value",
    ).withColumn("quotes", regexp_count("value", lit('"')))
    block_window = Window.partitionBy("file_path", "block").orderBy("row")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lines = lines.withColumn("odd", F.sum("quotes").over(running_window) % 2)
    # Whether a block starts inside quotes is not known yet, so count record ends for both parities.
    lines = lines.withColumns(
        {
            "odd_lines": F.sum("odd").over(running_window),
            "even_lines": F.sum(1 - col("odd")).over(running_window),
        }
    )
    lines = materialize(lines, "csv-lines")

    n_record_ends = when(col("starts_odd") == 1, col("odd_lines")).otherwise(
        col("even_lines")
    )
    file_window = Window.partitionBy("file_path")
    preceding_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = (
        lines.groupBy("file_path", "block")
        .agg(
            F.sum("quotes").alias("quotes"),
            F.sum(octet_length("value") + 1).alias("n_bytes"),
            F.max("odd_lines").alias("odd_lines"),
            F.max("even_lines").alias("even_lines"),
        )
        .withColumn(
            "starts_odd", zeroifnull(F.sum("quotes").over(preceding_window)) % 2
        )
        .withColumn(
            "records_before", zeroifnull(F.sum(n_record_ends).over(preceding_window))
        )
        .withColumn("n_records", F.sum(n_record_ends).over(file_window))
        .withColumn("ends_even", F.sum("quotes").over(file_window) % 2 == 0)
        .withColumn("n_bytes", F.sum("n_bytes").over(file_window))
        .drop("quotes", "odd_lines", "even_lines")
    )

    is_record_end = col("odd") == col("starts_odd")
    record_no = col("records_before") + n_record_ends - is_record_end.cast("int")
    # `n_bytes` assumes a newline per line, so it overcounts by one if the trailing newline is missing.
    lacks_final_newline = (col("n_bytes") - col("file_size")).isin(1, 1 - len(BOM_UTF8))
    is_unterminated = (
        lacks_final_newline & col("ends_even") & (record_no == col("n_records") - 1)
    )
    ordered_lines = sort_array(collect_list(struct("block", "row", "value")))
    return (
        lines.join(materialize(blocks, "csv-blocks"), ["file_path", "block"])
        .filter(record_no < col("n_records"))
        .groupBy(*_FILE_COLUMNS, record_no.alias("record_no"))
        .agg(
            array_join(ordered_lines["value"], "\n").alias("record"),
            bool_and(~is_unterminated).alias("terminated"),
        )
    )
