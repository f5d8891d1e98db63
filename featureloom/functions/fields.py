"""Split delimited records into fields and strictly parse typed values."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    explode,
    from_csv,
    lit,
    regexp_extract_all,
    split,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType

from featureloom.functions import ColumnOrName, as_column

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
CSV_RECORD_PATTERN = r'\G(?!\z)((?:"[^"]*+"|[^"\n]++)*+)(?:\n|\z)'
CSV_OPTIONS = {"escape": '"', "lineSep": "\n"}


def pushdown_barrier(column: Column) -> Column:
    """Return the value unchanged, blocking predicate pushdown so that later filters reuse it.

    Catalyst inlines an expression into every predicate that it pushes below a projection, which
    would parse a line once per check. It does not push these predicates below a generator.
    """
    return explode(array(column))


def split_fields(record: ColumnOrName, separator: str) -> Column:
    """Split on a literal separator, ignoring quotes and keeping empty fields."""
    return split(record, "\t" if separator == "\t" else re.escape(separator))


def is_valid_csv_record(record: ColumnOrName, n_fields: int) -> Column:
    """Check that a record is correctly quoted and has exactly `n_fields` fields.

    Spark's CSV parser cannot validate this: it silently closes unterminated quotes and counts
    only the fields that a query selects.
    """
    return as_column(record).rlike(
        rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{n_fields - 1}}}\z"
    )


def parse_csv_record(record: ColumnOrName, names: Sequence[str]) -> Column:
    """Parse a record into a struct of unescaped strings.

    Empty fields become null, and a malformed record returns a null struct.
    """
    schema = ", ".join(f"`{name}` string" for name in names)
    return when(
        is_valid_csv_record(record, len(names)), from_csv(record, schema, CSV_OPTIONS)
    )


def split_csv_records(text: ColumnOrName, keep_ends: bool = False) -> Column:
    """Split CSV text on unquoted line feeds. A record with an unterminated quote is dropped."""
    return regexp_extract_all(text, lit(CSV_RECORD_PATTERN), 0 if keep_ends else 1)


def parse_value(field: ColumnOrName, data_type: DataType) -> Column:
    """Parse a string field as `data_type`, returning null if it is malformed or out of range.

    A cast alone would also accept ' 7', '+7', '7e0' and 'NaN'.
    """
    text = as_column(field)
    if isinstance(data_type, StringType):
        return text
    pattern = (
        INTEGER_PATTERN if isinstance(data_type, IntegralType) else DECIMAL_PATTERN
    )
    return when(text.rlike(pattern), text.try_cast(data_type))
