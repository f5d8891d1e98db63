"""Exact binary classification metrics, computed for many groups of scores at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    expr,
    log,
    log1p,
    try_divide,
    when,
)

from featureloom.functions import ColumnOrName, as_column
from featureloom.operators.ordering import with_running_totals
from featureloom.operators.profile import unpivot_categories, fill_missing_keys
from featureloom.workspace import materialize

CLASS_COUNT_COLUMNS = ("n_positive", "n_negative")


def count_labels_by_score(
    df: DataFrame, score: ColumnOrName, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count positives (label 1) and negatives (all other rows) per group and distinct `score`.

    The result is the input to the ROC operators. Tied scores are aggregated into a single row.
    """
    is_positive = col(label).eqNullSafe(1)
    return df.groupBy(*by, as_column(score).alias("score")).agg(
        count_if(is_positive).alias("n_positive"),
        count_if(~is_positive).alias("n_negative"),
    )


def merge_score_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum existing class counts per group and `score`, in the `count_labels_by_score` schema."""
    return df.groupBy(*by, "score").agg(
        *[F.sum(name).alias(name) for name in CLASS_COUNT_COLUMNS]
    )


def compute_roc_auc(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts and `auc` per group from the output of `count_labels_by_score`.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half. It is null if either class is absent. Null scores rank lowest, and `n_scored`
    counts the rows with a non-null score.
    """
    ranked_df = with_running_totals(counts_df, ["score"], ["n_negative"], by)
    negatives_below = col("running_n_negative") - col("n_negative") / 2
    positives, negatives = (F.sum(name) for name in CLASS_COUNT_COLUMNS)
    u_statistic = F.sum(col("n_positive") * negatives_below)
    n_pairs = positives.cast("double") * negatives
    return ranked_df.groupBy(*by).agg(
        positives.alias("n_positive"),
        negatives.alias("n_negative"),
        expr("sum(nvl2(score, n_positive + n_negative, 0)) AS n_scored"),
        try_divide(u_statistic, n_pairs).alias("auc"),
    )


def compute_roc_curve(counts_df: DataFrame) -> DataFrame:
    """Return one ROC curve point per `count_labels_by_score` row, by descending threshold."""
    ranked_df = with_running_totals(counts_df, [desc("score")], CLASS_COUNT_COLUMNS)
    return ranked_df.select(
        "place",
        col("score").alias("threshold"),
        col("running_n_positive").alias("true_positives"),
        col("running_n_negative").alias("false_positives"),
        try_divide("running_n_positive", "total_n_positive").alias("tpr"),
        try_divide("running_n_negative", "total_n_negative").alias("fpr"),
    )


def log_loss(probability: ColumnOrName, label: str) -> Column:
    """Return an aggregate expression for the mean negative log probability of the true class."""
    probability = as_column(probability)
    return -avg(when(col(label) == 1, log(probability)).otherwise(log1p(-probability)))


def evaluate_probabilities(
    scored_df: DataFrame, probability: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute class counts, `auc` and `log_loss` per group from a materialized table of scores."""
    auc_df = compute_roc_auc(
        count_labels_by_score(scored_df, probability, label, by), by
    )
    loss_df = scored_df.groupBy(*by).agg(log_loss(probability, label).alias("log_loss"))
    return (
        auc_df.join(loss_df, list(by))
        if by
        else auc_df.withColumn("log_loss", loss_df.scalar())
    )


def evaluate_target_encoding(
    df: DataFrame, features: Sequence[str], label: str, is_train_col: str
) -> DataFrame:
    """Evaluate each feature's target encoding on the test rows: `n_test`, `n_unseen` and `auc`.

    A row's score is its category's positive rate in the training set, or the overall rate for an
    unseen category. Training and test rows are counted in the same aggregation, which avoids
    joining the rates back to individual rows.
    """
    is_train = col(is_train_col)
    is_positive = col(label).eqNullSafe(1)
    category_stats_df = (
        unpivot_categories(df, features, [label, is_train_col])
        .groupBy("feature", "category")
        .agg(
            try_divide(count_if(is_train & is_positive), count_if(is_train)).alias(
                "score"
            ),
            count_if(~is_train & is_positive).alias("n_positive"),
            count_if(~is_train & ~is_positive).alias("n_negative"),
        )
    )
    rate_counts_df = materialize(
        merge_score_counts(category_stats_df, ["feature"]), "past-rates"
    )

    n_rows = col("n_positive") + col("n_negative")
    test_counts_df = rate_counts_df.groupBy("feature").agg(
        F.sum(n_rows).alias("n_test"),
        F.sum(when(col("score").isNull(), n_rows)).alias("n_unseen"),
    )
    overall_rate = df.filter(is_train).agg(avg(is_positive.cast("int"))).first()[0]
    counts_df = merge_score_counts(
        rate_counts_df.fillna(overall_rate or 0.0, "score"), ["feature"]
    )
    report_df = test_counts_df.join(
        compute_roc_auc(counts_df, ["feature"]).select("feature", "auc"), "feature"
    )
    return fill_missing_keys(
        report_df, "feature", features, zeros=["n_test", "n_unseen"]
    )
