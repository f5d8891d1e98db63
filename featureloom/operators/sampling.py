"""Deterministic fold assignment, holdout splits and stratified sampling."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftrightunsigned, when, xxhash64

from featureloom.operators.ordering import RankedColumn


def assign_fold(key_col: str, n_folds: int) -> Column:
    """Return the non-negative integer key modulo `n_folds`. Duplicate keys share a fold."""
    return pmod(col(key_col), lit(n_folds)).cast("int")


def is_held_out(key_col: str, n_folds: int = 5) -> Column:
    """Return whether a row's integer key is in the holdout fold. Duplicate keys share a split."""
    return assign_fold(key_col, n_folds) == 0


def split_by_position(
    df: DataFrame, position_col: str, fraction: Fraction
) -> tuple[Column, int]:
    """Return a predicate selecting the first floor(fraction * n) rows, and that row count.

    Rows are ordered by `position_col`, which must contain unique integers. The predicate compares
    against a single literal, so Spark can push it down to the scan.
    """
    positions = RankedColumn(df, position_col)
    if (n_first := math.floor(fraction * positions.n_rows)) == 0:
        return lit(False), 0
    return col(position_col) <= positions.values_at([n_first - 1])[n_first - 1], n_first


def subsample_classes(
    df: DataFrame,
    key_col: str,
    label_col: str,
    positive_rate: float,
    negative_rate: float,
    seed: int = 0,
) -> DataFrame:
    """Sample positives (label 1) and other rows at separate rates, adding 1 / rate as `weight`.

    Sampling is based on a hash of the key, so it is unaffected by row order or task retries.
    """
    if not (0 < positive_rate <= 1 and 0 < negative_rate <= 1):
        raise ValueError("Sampling rates must be above 0 and at most 1")
    rate = when(col(label_col) == 1, positive_rate).otherwise(negative_rate)
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), key_col), 11) / 2**53
    return df.filter(uniform_hash < rate).withColumn("weight", 1 / rate)


def correct_for_subsampling(
    prob_col: str, positive_rate: float, negative_rate: float
) -> Column:
    """Recalibrate a probability learned on `subsample_classes` output to the full dataset."""
    raw_prob = col(prob_col)
    return raw_prob / (raw_prob + positive_rate / negative_rate * (1 - raw_prob))
