"""Profile many columns in one scan: counts, label rates, summary statistics and histograms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from featureloom.functions import ColumnOrName
from featureloom.functions.numeric import valid_or_null, mean_of_valid
from featureloom.operators.sizing import create_literal_df, union_all


def unpivot_categories(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Unpivot features to long format, with columns `id_cols`, `feature` and `category`.

    `category` is the value cast to a string, with null replaced by the empty string.
    """
    id_names = df.select(*id_cols).columns
    str_cols = [
        F.expr(f"coalesce(string(`{name}`), '') AS `{name}`") for name in features
    ]
    return df.select(*id_cols, *str_cols).unpivot(
        id_names, list(features), "feature", "category"
    )


def count_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count rows (`n_rows`) per feature and category."""
    categories = unpivot_categories(df, features)
    return categories.groupBy("feature", "category").agg(F.count("*").alias("n_rows"))


def count_categories_by_table(
    tables: Mapping[str, DataFrame], features: Sequence[str]
) -> DataFrame:
    """Count rows per feature and category, with one column per named table (0 if absent)."""
    categories = union_all(
        unpivot_categories(df, features, [lit(name).alias("source")])
        for name, df in tables.items()
    )
    counts = [count_if(col("source") == name).alias(name) for name in tables]
    return categories.groupBy("feature", "category").agg(*counts)


def label_rates(
    df: DataFrame, by: Sequence[ColumnOrName], label_col: str, positive_count_col: str
) -> DataFrame:
    """Return `n_rows`, the count of positives (label 1) and the positive `rate` per group."""
    counts = df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        count_if(col(label_col) == 1).alias(positive_count_col),
    )
    return counts.withColumn("rate", col(positive_count_col) / col("n_rows"))


def label_rates_by_category(
    df: DataFrame, features: Sequence[str], label_col: str, positive_count_col: str
) -> DataFrame:
    """Compute `label_rates` for every category of every feature.

    With map-side aggregation, even a skewed category shuffles only one row per task.
    """
    categories = unpivot_categories(df, features, [label_col])
    return label_rates(
        categories, ["feature", "category"], label_col, positive_count_col
    )


def means_excluding_sentinel(
    df: DataFrame, features: Sequence[str], sentinel: float = 0.0
) -> DataFrame:
    """Return `n_known`, `n_missing` and the `mean_value` of the valid values per feature."""
    summaries = [
        struct(
            lit(name).alias("feature"),
            F.count(valid_or_null(name, sentinel)).alias("n_known"),
            count_if(valid_or_null(name, sentinel).isNull()).alias("n_missing"),
            mean_of_valid(name, sentinel).alias("mean_value"),
        )
        for name in features
    ]
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def summarize_features(
    df: DataFrame, integer_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Return each feature's null count, distinct count and mode, plus min/max/mean for integers.

    All statistics are derived from a single table of value counts. Ties for the mode go to the
    lexicographically smallest value.
    """
    features = [*integer_cols, *categorical_cols]
    str_df = df.selectExpr(*[f"string(`{name}`) AS `{name}`" for name in features])
    counts = (
        str_df.unpivot([], features, "feature", "value")
        .groupBy("feature", "value")
        .count()
    )

    is_not_null = col("value").isNotNull()
    count = col("count")
    int_value = when(col("feature").isin(*integer_cols), col("value").cast("long"))
    mode = F.min(when(is_not_null, struct((-count).alias("rank"), "value")))
    total = F.sum(int_value.cast("decimal(19)") * count).cast("double")
    summary = counts.groupBy("feature").agg(
        F.sum(when(~is_not_null, count)).alias("n_missing"),
        F.count("value").alias("n_distinct"),
        mode["value"].alias("top_value"),
        (-mode["rank"]).alias("top_rows"),
        F.min(int_value).alias("min_value"),
        F.max(int_value).alias("max_value"),
        (total / F.sum(when(is_not_null, count))).alias("mean_value"),
    )
    return fill_missing_keys(
        summary, "feature", features, zeros=["n_missing", "n_distinct", "top_rows"]
    )


def fill_missing_keys(
    report: DataFrame, key_col: str, keys: Sequence[str], zeros: Sequence[str] = ()
) -> DataFrame:
    """Ensure the report has a row for every key, filling nulls in the `zeros` columns with 0."""
    keys_df = create_literal_df(
        report.sparkSession, [(key,) for key in keys], f"{key_col} string"
    )
    return keys_df.join(report, key_col, "left").fillna(0, list(zeros))


def compute_histograms(
    df: DataFrame, scales: Mapping[str, Column], n_bins: int
) -> DataFrame:
    """Compute an equal-width density histogram of the non-null values of each named scale.

    Empty bins are included and the maximum falls in the last bin. A constant scale has a single
    bin with a null density. Requires two scans and shuffles only bin counts.
    """
    scaled_df = df.select(
        [expr.cast("double").alias(name) for name, expr in scales.items()]
    )
    values = scaled_df.unpivot([], list(scales), "scale", "value").dropna()
    stats = (
        values.groupBy("scale")
        .agg(F.min("value"), F.max("value"), F.count("*"))
        .collect()
    )
    schema = "scale string, low double, high double, n_values long"
    ranges = create_literal_df(df.sparkSession, stats, schema)

    low = col("low")
    span = col("high") - col("low")
    raw_index = floor(try_divide(n_bins * (col("value") - low), span))
    bin_index = least(zeroifnull(raw_index), lit(n_bins - 1)).cast("int")
    counts = (
        values.join(ranges, "scale").groupBy("scale", bin_index.alias("bin")).count()
    )

    last_bin = when(span > 0, n_bins - 1).otherwise(0)
    bins = ranges.withColumn("bin", explode(sequence(lit(0), last_bin)))
    width = span / n_bins
    n_rows = zeroifnull("count")
    return bins.join(counts, ["scale", "bin"], "left").select(
        "scale",
        "bin",
        (low + col("bin") * width).alias("bin_low"),
        (low + (col("bin") + 1) * width).alias("bin_high"),
        n_rows.alias("n_rows"),
        try_divide(n_rows, col("n_values") * width).alias("density"),
    )
