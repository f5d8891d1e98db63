"""Chi-square tests for ranking categorical features against a label."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from featureloom.functions.numeric import NOISE_DECIMAL_PLACES, chi_square_p_value
from featureloom.operators.ordering import small_table_window
from featureloom.operators.profile import unpivot_categories, fill_missing_keys
from featureloom.operators.sizing import collect_bounded

MAX_LABELS = 100
# Smaller p-values are treated as 0. On large datasets, every useful feature falls below this.
P_VALUE_FLOOR = 1e-9


def chi_square_statistics(
    contingency_df: DataFrame, count_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute `statistic` and `dof` for the contingency table in each `by` group.

    Each row is a category, with one count column per label. The statistic is computed as
    N * (sum of O^2 / (row total * column total) - 1), which accounts for empty cells and needs a
    single aggregation regardless of cardinality.
    """
    row_total = _sum_columns([col(name) for name in count_cols])
    column_totals = [F.sum(name) for name in count_cols]
    ratios = [
        zeroifnull(try_divide(F.sum(F.pow(name, 2) / row_total), total))
        for name, total in zip(count_cols, column_totals)
    ]
    n_labels = _sum_columns([(total > 0).cast("int") for total in column_totals])
    dof = (count("*") - 1) * (n_labels - 1)
    statistic = F.round(
        greatest(_sum_columns(column_totals) * (_sum_columns(ratios) - 1), lit(0)),
        NOISE_DECIMAL_PLACES,
    )
    return (
        contingency_df.filter(row_total > 0)
        .groupBy(*by)
        .agg(
            when(dof > 0, statistic).otherwise(0.0).alias("statistic"), dof.alias("dof")
        )
    )


def rank_tests(
    stats_df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `p_value` and a rank (`place`) by p-value, descending statistic, then `features` order.

    MLlib's selectors rank by p-value only, so they break ties between strong features arbitrarily.
    """
    p_value = col("p_value")
    order_by = [
        p_value,
        desc("statistic"),
        array_position(lit(list(features)), col("feature")),
    ]
    window = small_table_window(by).orderBy(*order_by)
    return (
        stats_df.withColumn("p_value", chi_square_p_value("statistic", "dof"))
        .withColumn("p_value", when(p_value < P_VALUE_FLOOR, 0.0).otherwise(p_value))
        .withColumn("place", row_number().over(window))
    )


def rank_features(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Test and rank features against a label: `statistic`, `dof`, `p_value` and `place`."""
    label_rows = collect_bounded(
        df.select(label).distinct(), MAX_LABELS, f"values of {label}"
    )
    label_values = sorted((row[0] for row in label_rows), key=str) or [None]
    count_exprs = {
        f"n_label_{index}": count_if(col(label).eqNullSafe(value))
        for index, value in enumerate(label_values)
    }
    contingency_df = (
        unpivot_categories(df, features, [label])
        .groupBy("feature", "category")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    stats_df = chi_square_statistics(contingency_df, list(count_exprs), ["feature"])
    return rank_tests(
        fill_missing_keys(stats_df, "feature", features, ["statistic", "dof"]), features
    )


def _sum_columns(columns: Sequence[Column]) -> Column:
    return reduce(operator.add, columns)
