"""Wrap user-supplied Python functions as UDFs."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import udf
from pyspark.sql.types import DataType

from featureloom.functions import ColumnOrName


def null_safe_udf(
    func: Callable[[Any], Any], return_type: DataType | str
) -> Callable[[ColumnOrName], Column]:
    """Wrap a one-argument function as a UDF. Null input returns null without calling it.

    Values are transferred in Arrow batches, and Spark runs nested calls in one Python round trip.
    """

    def null_safe(value):
        return None if value is None else func(value)

    return udf(null_safe, return_type, useArrow=True)
