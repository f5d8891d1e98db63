"""Schemas and readers for the warehouse, a directory of named Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from featureloom.operators.sizing import collect_bounded
from featureloom.sources.click_log import IMPRESSION_SCHEMA

_LINES_SCHEMA = "file_id bigint, line_no bigint, raw_line string"
_PASSENGER_FIELDS_DDL = (
    "pclass int, full_name string, sex string, age double, sibsp int, parch int, "
    "ticket string, fare double, cabin string, embarked string"
)
SCHEMAS = {
    "labeled_lines": _LINES_SCHEMA,
    "unlabeled_lines": _LINES_SCHEMA,
    "labeled_passengers": f"passenger_id bigint, survived int, {_PASSENGER_FIELDS_DDL}",
    "unlabeled_passengers": f"passenger_id bigint, {_PASSENGER_FIELDS_DDL}",
    "title_groups": "title string, title_code int",
    "forum_posts": "post_id bigint, title string, content_html string, tags string",
    "post_files": "file_id bigint, file_time timestamp_ntz, file_text string",
    "stop_words": "word string",
    "ad_impressions": IMPRESSION_SCHEMA,
    "ad_log_lines": "log_pos bigint, file_time timestamp_ntz, raw_line string",
}

# Word lists are configuration that is inlined into query plans as literals, so their size is capped.
MAX_LIST_ENTRIES = 10_000


def read_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Read a warehouse table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{warehouse_dir}/{name}.parquet")


def collect_word_list(words: DataFrame) -> list[str]:
    """Collect a small single-column DataFrame into a sorted list."""
    return sorted(
        word for (word,) in collect_bounded(words, MAX_LIST_ENTRIES, "listed words")
    )


def read_stop_words(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """Read the stop words to remove during text cleaning."""
    return collect_word_list(read_table(spark, warehouse_dir, "stop_words"))


def read_title_codes(spark: SparkSession, warehouse_dir: str) -> dict[str, int]:
    """Read the mapping from passenger title to group code."""
    table = read_table(spark, warehouse_dir, "title_groups")
    return dict(sorted(collect_bounded(table, MAX_LIST_ENTRIES, "titles")))
