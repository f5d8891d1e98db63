"""Read and write the tab-separated display-ad log: a label, 13 integers and 26 hashed categories.

A plain line has only those 40 fields. A positioned line is prefixed with two more: its log
position, used as the deduplication key, and its file timestamp in microseconds.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    exists,
    get,
    size,
    split,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import LongType

from featureloom.functions.fields import pushdown_barrier, parse_value, split_fields

INTEGER_FEATURES = tuple(f"i{index}" for index in range(1, 14))
CATEGORICAL_FEATURES = tuple(f"c{index}" for index in range(1, 27))
FIELD_TYPES = {
    "clicked": "int",
    **dict.fromkeys(INTEGER_FEATURES, "bigint"),
    **dict.fromkeys(CATEGORICAL_FEATURES, "string"),
}
IMPRESSION_SCHEMA = ", ".join(
    f"{name} {data_type}"
    for name, data_type in {"log_pos": "bigint", **FIELD_TYPES}.items()
)
VALIDATED_SCHEMA = (
    f"{IMPRESSION_SCHEMA}, reason string, raw_line string, outcome string"
)

# Fast path: up to 18 digits always fit in 64 bits, so one regex match validates nearly every line.
_SHORT_INTEGERS_PATTERN = (
    rf"\A[01](?:\t(?:-?[0-9]{{1,18}}+)?+){{{len(INTEGER_FEATURES)}}}\t"
)


def validate_click_lines(lines: DataFrame) -> DataFrame:
    """Split `raw_line` into string `fields` and add a `status`: 'ok' or the rejection reason."""
    line, fields = col("raw_line"), col("fields")
    has_bad_integer = exists(
        F.slice(fields, 2, len(INTEGER_FEATURES)),
        lambda field: (field != "") & parse_value(field, LongType()).isNull(),
    )
    status = (
        when(line == "", "blank")
        .when(size(fields) != len(FIELD_TYPES), "bad_fields")
        .when(line.rlike(_SHORT_INTEGERS_PATTERN), "ok")
        .when(~fields[0].isin("0", "1"), "bad_label")
        .when(has_bad_integer, "bad_number")
        .otherwise("ok")
    )
    split_df = lines.withColumn("fields", pushdown_barrier(split_fields(line, "\t")))
    return split_df.withColumn("status", status)


def parse_click_lines(lines: DataFrame) -> DataFrame:
    """Add `status` and the 40 typed columns, which are null for empty fields and rejected lines."""
    validated_df = validate_click_lines(lines)
    masked_df = validated_df.withColumn(
        "fields", when(col("status") == "ok", col("fields"))
    )
    cast_exprs = [
        f"if(fields[{index}] = '', NULL, {data_type}(fields[{index}])) AS {name}"
        for index, (name, data_type) in enumerate(FIELD_TYPES.items())
    ]
    return masked_df.selectExpr(*lines.columns, "status", *cast_exprs)


def valid_impressions(lines: DataFrame) -> DataFrame:
    """Return the valid lines, with the 40 typed columns in place of `raw_line`."""
    return (
        parse_click_lines(lines)
        .filter(col("status") == "ok")
        .drop("raw_line", "status")
    )


def triage_click_lines(lines: DataFrame) -> DataFrame:
    """Set each positioned line's `outcome`: accepted as a typed row or quarantined with raw text."""
    status = when(col("log_pos").isNull(), "bad_position").otherwise(col("status"))
    is_valid = status == "ok"
    return parse_click_lines(lines).select(
        "log_pos",
        *FIELD_TYPES,
        when(~is_valid, status).alias("reason"),
        when(~is_valid, col("raw_line")).alias("raw_line"),
        when(is_valid, "accepted").otherwise("quarantined").alias("outcome"),
    )


def accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the accepted rows with their log position and typed columns."""
    return validated_df.filter(col("outcome") == "accepted").select(
        "log_pos", *FIELD_TYPES
    )


def quarantined_rows(validated_df: DataFrame) -> DataFrame:
    """Return the quarantined lines with their log position and rejection reason."""
    return validated_df.filter(col("outcome") == "quarantined").select(
        "log_pos", "reason", "raw_line"
    )


def read_click_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid lines of plain log files into 40 typed columns."""
    return valid_impressions(spark.read.text(path).toDF("raw_line"))


def write_click_log(impressions: DataFrame, path: str) -> None:
    """Write plain log files, sorted by `log_pos` across part files in file name order."""
    fields = ", ".join(f"string({name})" for name in FIELD_TYPES)
    lines = impressions.selectExpr(
        "log_pos", rf"array_join(array({fields}), '\t', '') AS line"
    )
    lines.orderBy("log_pos").select("line").write.text(path)


def format_positioned_line(
    log_pos: Column, file_time: Column, raw_line: Column
) -> Column:
    """Prefix a plain line with its log position and file timestamp."""
    return concat_ws("\t", log_pos, unix_micros(file_time), raw_line)


def parse_positioned_lines(text_df: DataFrame) -> DataFrame:
    """Parse `log_pos`, `file_time` and `raw_line` from a batch or stream of positioned lines.

    A line that does not start with both numbers is kept intact, with a null position and timestamp.
    """
    split_df = text_df.withColumn("parts", pushdown_barrier(split("value", "\t", 3)))
    log_pos, micros = (parse_value(get("parts", index), LongType()) for index in (0, 1))
    has_valid_prefix = (size("parts") == 3) & log_pos.isNotNull() & micros.isNotNull()
    return split_df.select(
        when(has_valid_prefix, log_pos).alias("log_pos"),
        when(has_valid_prefix, timestamp_micros(micros)).alias("file_time"),
        when(has_valid_prefix, get("parts", 2))
        .otherwise(col("value"))
        .alias("raw_line"),
    )
