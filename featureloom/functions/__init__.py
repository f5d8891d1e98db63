"""Column expressions. They work on batches and streams alike and never start a job."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """The column itself, or the column of that name."""
    return col(column) if isinstance(column, str) else column


def collection_literal(value: list | tuple | dict, data_type: str) -> Column:
    """An array or map literal, sent to the JVM in one piece and folded when the plan is made."""
    return from_json(lit(json.dumps(value)), data_type)
