"""Measure feature distribution shift between historical and new data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from featureloom.operators.profile import count_categories_by_table, fill_missing_keys
from featureloom.workspace import materialize


def compute_category_shift(
    history: DataFrame, new: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each dataset's missing rate, `n_unseen` and total variation `distance` per feature.

    Nulls and empty strings form a single missing category. `n_unseen` counts new rows whose
    category does not appear in `history`. If a dataset is empty, its missing rate and the distance
    are null. Both datasets are counted in one aggregation, avoiding a join on skewed features.
    """
    counts = count_categories_by_table({"history": history, "new": new}, features)
    counts = materialize(counts, "category-counts")
    totals = [F.sum(source).alias(source) for source in ("history", "new")]
    row_counts = (
        counts.filter(col("feature") == features[0]).agg(*totals).first().asDict()
    )

    def fraction_of_total(source: str, n_rows: Column) -> Column:
        return try_divide(n_rows, lit(row_counts[source] or 0))

    def missing_rate(source: str) -> Column:
        n_missing = F.sum(when(col("category") == "", col(source)).otherwise(0))
        return fraction_of_total(source, n_missing).alias(f"missing_{source}")

    # Use a common denominator so the differences are integers and their sum is exact.
    n_history, n_new = (
        lit(count or 0).cast("decimal(18)") for count in row_counts.values()
    )
    total_diff = F.sum(F.abs(col("history") * n_new - col("new") * n_history)).cast(
        "double"
    )
    report = counts.groupBy("feature").agg(
        missing_rate("history"),
        missing_rate("new"),
        F.sum(when(col("history") == 0, col("new"))).alias("n_unseen"),
        try_divide(total_diff, (2 * n_history * n_new).cast("double")).alias(
            "distance"
        ),
    )
    return fill_missing_keys(report, "feature", features, zeros=["n_unseen"])
