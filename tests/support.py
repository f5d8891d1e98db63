"""Helpers for building test tables and comparing results with Python or DuckDB references."""

import math
from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime
from statistics import fmean

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featureloom.sources.tables import SCHEMAS

# Make small inputs use the same plans as large ones: many partitions and shuffle joins.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings_changed(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def write_warehouse(warehouse_dir, **tables):
    """Write each warehouse table to Parquet from a list of tuples. Omitted tables are empty."""
    warehouse_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), warehouse_dir / f"{name}.parquet"
        )
    return str(warehouse_dir)


def connect(warehouse):
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.execute(f"CREATE VIEW {name} AS FROM '{warehouse}/{name}.parquet'")
    return conn


def run_query(warehouse, sql):
    return connect(warehouse).execute(sql).fetchall()


def arrow_to_rows(table):
    """Convert an Arrow table to row tuples, with timestamps as naive UTC datetimes."""

    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return [tuple(map(strip_timezone, row.values())) for row in table.to_pylist()]


def _sort_key(row):
    def normalize(value):
        return (
            repr(round(float(value), 6) + 0.0)
            if isinstance(value, float)
            else repr(value)
        )

    return [normalize(value) for value in row]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-8)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(actual, warehouse, sql):
    table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    expected = connect(warehouse).execute(sql)
    assert table.column_names == [column[0] for column in expected.description]
    assert_same_rows(arrow_to_rows(table), expected.fetchall())


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"n long, value {data_type}")
    return [
        result for _, result in sorted(df.select("n", column_fn("value")).collect())
    ]


def pairwise_auc(scored):
    """Compute ROC AUC from (label, score) pairs by comparing every positive with every negative."""
    scored = list(scored)
    positives = np.array([score for label, score in scored if label == 1])
    negatives = np.array([score for label, score in scored if label != 1])
    return float(np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def mean_log_loss(scored):
    return fmean(-math.log(p if label == 1 else 1 - p) for label, p in scored)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
