"""Parse passenger CSV files (one record per line), and read and write survival predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, zeroifnull
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from featureloom.functions.fields import parse_csv_record, pushdown_barrier, parse_value
from featureloom.functions.text import extract_title

LABELED_SCHEMA = (
    StructType()
    .add("passenger_id", LongType())
    .add("survived", IntegerType())
    .add("pclass", IntegerType())
    .add("full_name", StringType())
    .add("sex", StringType())
    .add("age", DoubleType())
    .add("sibsp", IntegerType())
    .add("parch", IntegerType())
    .add("ticket", StringType())
    .add("fare", DoubleType())
    .add("cabin", StringType())
    .add("embarked", StringType())
)
UNLABELED_SCHEMA = StructType(
    [field for field in LABELED_SCHEMA if field.name != "survived"]
)
HEADER_PREFIX = "PassengerId,"


def validate_passenger_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Split `raw_line` into string `fields` and add a `status`: 'ok' or the rejection reason."""
    line, fields = col("raw_line"), col("fields")
    status = (
        when(line == "", "blank")
        .when(line.startswith(HEADER_PREFIX), "header")
        .when(fields.isNull(), "bad_fields")
    )
    if "survived" in schema.names:
        label = fields["survived"]
        status = status.when(label.isNull() | ~label.isin("0", "1"), "bad_label")
    status = status.when(
        parse_value(fields["passenger_id"], LongType()).isNull(), "bad_number"
    )
    split_df = lines.withColumn(
        "fields", pushdown_barrier(parse_csv_record(line, schema.names))
    )
    return split_df.withColumn("status", status.otherwise("ok"))


def cast_passenger_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Cast the fields of valid lines to `schema`. Empty or unparseable values become null."""
    valid_df = validate_passenger_lines(lines, schema).filter(col("status") == "ok")
    return valid_df.select(
        [
            parse_value(f"fields.{field.name}", field.dataType).alias(field.name)
            for field in schema
        ]
    )


def parse_passengers(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse a batch or stream of lines into model input columns.

    The title is extracted from the name, and a missing age or fare is filled with 0.
    """
    id_and_label_cols = [
        name for name in ("passenger_id", "survived") if name in schema.names
    ]
    return cast_passenger_fields(lines, schema).select(
        *id_and_label_cols,
        extract_title("full_name").alias("title"),
        "pclass",
        "sex",
        zeroifnull("age").alias("age"),
        "sibsp",
        "parch",
        zeroifnull("fare").alias("fare"),
        "embarked",
    )


def read_passengers(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files that share a schema, dropping headers and malformed lines at any position."""
    return parse_passengers(spark.read.text(path).toDF("raw_line"), schema)


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write `passenger_id,survived` lines without a header. Fails if the directory exists."""
    predictions.select("passenger_id", "survived").write.csv(path, mode="errorifexists")


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of prediction CSV files."""
    return spark.read.csv(path, schema="passenger_id bigint, survived int")
