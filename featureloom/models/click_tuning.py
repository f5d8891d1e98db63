"""Walk-forward tuning of the click model's L2 penalty, so no model trains on future rows."""

from collections.abc import Sequence
from itertools import batched, product
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_set, desc, lit, rank

from featureloom.functions.numeric import NOISE_DECIMAL_PLACES, bucketize
from featureloom.models.clicks import (
    HASH_SLOTS,
    click_label,
    hashed_encoder,
    repartition_for_fit,
    clipped_probability,
)
from featureloom.models.logistic import fit_sparse_logistic
from featureloom.models.stages import with_probability
from featureloom.operators.metrics import evaluate_probabilities
from featureloom.operators.ordering import RankedColumn, small_table_window
from featureloom.operators.sizing import create_literal_df, map_concurrently, union_all
from featureloom.workspace import checkpoint

# Total row budget for concurrent fits, since MLlib caches a copy of the training data per fit.
CONCURRENT_FIT_ROWS = 16_000_000


class ValidationTrial(NamedTuple):
    """A penalty and a test slice. The model is trained on all preceding slices."""

    penalty_power: int
    slice_no: int
    n_train: int
    n_test: int


_TEST_SCHEMA = "penalty_power int, slice_no int, n_train long, n_test long"
_TEST_KEY = ["penalty_power", "slice_no"]


def walk_forward_validate(
    impressions: DataFrame,
    penalty_powers: Sequence[int],
    n_slices: int,
    n_slots: int = HASH_SLOTS,
) -> DataFrame:
    """Compute `log_loss` and `auc` for each penalty 10^power on every log slice except the first.

    Each slice is encoded once and checkpointed separately, so a fit reads only the slices it needs.
    Small fits run concurrently. A slice is evaluated only if it and its training data each contain
    both classes.
    """
    spark = impressions.sparkSession
    positions = RankedColumn(impressions, "log_pos")
    offsets = [
        positions.rows_before_slice(index, n_slices) for index in range(n_slices + 1)
    ]
    trials = [
        ValidationTrial(
            power, index, offsets[index], offsets[index + 1] - offsets[index]
        )
        for power, index in product(penalty_powers, range(1, n_slices))
    ]

    slice_no = bucketize("log_pos", positions.slice_starts(n_slices))

    def encode_slice(index: int) -> DataFrame:
        df = repartition_for_fit(
            impressions.filter(slice_no == index), positions.n_rows, n_slices
        )
        return checkpoint(
            hashed_encoder(n_slots).transform(df).select("features", click_label())
        )

    slices = map_concurrently(spark, encode_slice, range(n_slices))
    scores = []
    testable = _testable_slices(
        impressions.select(slice_no.alias("slice_no"), click_label())
    )
    parallelism = max(CONCURRENT_FIT_ROWS // max(offsets[-2], 1), 1)
    largest_first = sorted(trials, key=lambda trial: -trial.slice_no)
    for batch in batched(
        (trial for trial in largest_first if trial.slice_no in testable), parallelism
    ):
        scores += map_concurrently(
            spark, lambda trial: _fit_and_score(slices, trial, n_slots), batch
        )

    report = create_literal_df(spark, trials, _TEST_SCHEMA)
    if not scores:
        return _mark_best(
            report.selectExpr("*", "double(NULL) AS log_loss", "double(NULL) AS auc")
        )
    metrics = evaluate_probabilities(
        union_all(scores), "probability", "label", _TEST_KEY
    )
    return _mark_best(
        report.join(metrics.select(*_TEST_KEY, "log_loss", "auc"), _TEST_KEY, "left")
    )


def _testable_slices(examples: DataFrame) -> set[int]:
    testable, train_labels = set(), set()
    labels_by_slice = examples.groupBy("slice_no").agg(collect_set("label")).collect()
    for slice_no, labels in sorted(labels_by_slice):
        if len(train_labels) == len(labels) == 2:
            testable.add(slice_no)
        train_labels.update(labels)
    return testable


def _fit_and_score(
    slices: Sequence[DataFrame], trial: ValidationTrial, n_slots: int
) -> DataFrame:
    train_df = union_all(slices[: trial.slice_no])
    model = fit_sparse_logistic(
        train_df, trial.n_train, n_slots, 10.0**trial.penalty_power
    )
    scored_df = with_probability(model, slices[trial.slice_no])
    key_cols = [lit(getattr(trial, name)).alias(name) for name in _TEST_KEY]
    return checkpoint(scored_df.select(*key_cols, "label", clipped_probability()))


def _mark_best(report: DataFrame) -> DataFrame:
    """Flag the penalty with the lowest mean log loss, breaking ties by the strongest penalty."""
    mean_loss = F.round(
        avg("log_loss").over(Window.partitionBy("penalty_power")), NOISE_DECIMAL_PLACES
    )
    rank_window = small_table_window().orderBy("mean_loss", desc("penalty_power"))
    loss_df = report.withColumn("mean_loss", mean_loss)
    return loss_df.withColumn("is_best", rank().over(rank_window) == 1).drop(
        "mean_loss"
    )
