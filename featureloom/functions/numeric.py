"""Numeric column expressions for missing values, logarithms, buckets and rates."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    format_string,
    greatest,
    java_method,
    length,
    lit,
    log10,
    log1p,
    regr_sxx,
    regr_sxy,
    regr_syy,
    rint,
    sqrt,
    try_divide,
    when,
)

from featureloom.functions import ColumnOrName, as_column

# Decimal places beyond which a sum of doubles depends on summation order.
NOISE_DECIMAL_PLACES = 9


def valid_or_null(column: ColumnOrName, sentinel: float | None = 0.0) -> Column:
    """Replace non-finite values and the missing-value sentinel with null."""
    value = as_column(column)
    # Spark orders NaN above infinity.
    is_finite = (value > -math.inf) & (value < math.inf)
    return when(
        is_finite if sentinel is None else is_finite & (value != sentinel), value
    )


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    return valid_or_null(column, sentinel=None)


def round_mean(mean: Column, decimals: int = 2) -> Column:
    """Round half up, without letting floating-point summation error break an exact tie."""
    return F.round(F.round(mean, NOISE_DECIMAL_PLACES), decimals)


def mean_of_valid(
    column: ColumnOrName, sentinel: float | None = 0.0, decimals: int = 2
) -> Column:
    """Aggregate: return the rounded mean of the valid values, or null if there are none."""
    return round_mean(avg(valid_or_null(column, sentinel)), decimals)


def rounded_desc(score: ColumnOrName, decimals: int) -> Column:
    """Build a descending sort key in which scores that round to the same value are tied."""
    # `round` would build a decimal for every row.
    return rint(as_column(score) * 10**decimals).desc()


def log10_rounded(column: ColumnOrName, decimals: int = 5) -> Column:
    """Return the rounded base-10 logarithm, or null if the value is not positive."""
    return F.round(log10(column), decimals)


def log_count(column: ColumnOrName) -> Column:
    """Compute ln(1 + count) to compress long tails. Null and negative counts are treated as 0."""
    return log1p(greatest(column, lit(0)))


def bucketize(column: ColumnOrName, splits: Sequence[float]) -> Column:
    """Return the bucket index: the number of ascending splits <= the value. Null stays null.

    The outer buckets are unbounded, so no value is out of range. The expression is a binary
    search, and integers are compared as integers.
    """
    if list(splits) != sorted(splits):
        raise ValueError(f"Bucket splits must ascend: {list(splits)}")
    value = as_column(column)

    def binary_search(low: int, high: int) -> Column | int:
        if low == high:
            return low
        mid = (low + high) // 2
        lower_branch = when(value < splits[mid], binary_search(low, mid))
        return lower_branch.otherwise(binary_search(mid + 1, high))

    return when(value.isNotNull(), binary_search(0, len(splits)))


def magnitude_bucket(column: ColumnOrName) -> Column:
    """Return an integer's digit count; 0 for zero, -1 if negative and -2 if null."""
    value = as_column(column)
    return (
        when(value > 0, length(value.cast("string")))
        .when(value == 0, 0)
        .when(value < 0, -1)
        .otherwise(-2)
    )


def format_ratio(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Format the ratio of two counts with two decimals, such as '0.50'.

    Integer arithmetic guarantees half-up rounding of exact ties; floating point does not.
    """
    count, total = as_column(count), as_column(total)
    hundredths = call_function(
        "div", 200 * count.cast("long") + total, 2 * total.cast("long")
    )
    return when(total > 0, format_string("%.2f", hundredths / 100))


def pearson(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Aggregate: return the correlation of non-null pairs, or null if either column is constant.

    The built-in `corr` raises on a constant column in ANSI mode.
    """
    denominator = sqrt(regr_sxx(left, right)) * sqrt(regr_syy(left, right))
    return try_divide(regr_sxy(left, right), denominator)


def chi_square_p_value(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the chi-square upper-tail probability, or 1 with no degrees of freedom."""
    statistic = as_column(statistic)
    dof = as_column(dof)
    # Commons Math ships with Spark; MLlib uses it for its own p-values.
    gamma_class = lit("org.apache.commons.math3.special.Gamma")
    p_value = java_method(gamma_class, lit("regularizedGammaQ"), dof / 2, statistic / 2)
    return when(dof > 0, p_value.cast("double")).otherwise(1.0)
