"""Correlations and principal components."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    sqrt,
    try_divide,
    try_subtract,
    zeroifnull,
)

from featureloom.operators.ordering import with_running_totals
from featureloom.operators.sizing import create_literal_df
from featureloom.workspace import materialize

# Relative tolerance below which a covariance or component loading is floating-point noise.
NUMERIC_TOLERANCE = 1e-12
# Any value in a column works as its offset, so use the minimum of a sample of this many rows.
ORIGIN_SAMPLE_ROWS = 1000


def pairwise_pearson(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute `n_rows` and Pearson `correlation` per column pair, using pairwise-complete rows.

    A single scan computes per-partition means and centered sums for each pair, which are then
    merged. Each column is first shifted by one of its own values, so large integers do not lose
    precision when cast to double.
    """
    sample_rows = df.select(*features).take(ORIGIN_SAMPLE_ROWS)
    offsets = [
        min({row[name] for row in sample_rows} - {None}, default=0) for name in features
    ]
    shifted_df = df.select(
        [
            coalesce(try_subtract(name, lit(offset)), col(name) - float(offset)).alias(
                name
            )
            for name, offset in zip(features, offsets)
        ]
    )
    pairs = [(pair_id, *pair) for pair_id, pair in enumerate(combinations(features, 2))]

    def combine_moments(n, a, b, aa=0.0, bb=0.0, ab=0.0) -> tuple[float, ...]:
        """Return the combined count, means and centered sums of groups or individual points."""
        mean_a, mean_b = (x[0] + n @ (x - x[0]) / n.sum() for x in (a, b))
        a, b = a - mean_a, b - mean_b
        sums = [
            np.sum(within_group) + n @ (x * y)
            for within_group, x, y in [(aa, a, a), (bb, b, b), (ab, a, b)]
        ]
        return n.sum(), mean_a, mean_b, *sums

    def summarize_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partials = defaultdict(list)
        for batch in batches:
            for pair_id, *names in pairs:
                a, b = (batch[name].to_numpy() for name in names)
                if len(valid_rows := np.flatnonzero(~np.isnan(a + b))):
                    partials[pair_id].append(
                        combine_moments(
                            np.ones(len(valid_rows)), a[valid_rows], b[valid_rows]
                        )
                    )
        if partials:
            yield pd.DataFrame(
                (pair_id, *combine_moments(*np.array(moments).T))
                for pair_id, moments in partials.items()
            )

    def merge_partials(partials_pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [
                (
                    partials_pdf["pair"].iloc[0],
                    *combine_moments(*partials_pdf.to_numpy().T[1:]),
                )
            ]
        )

    schema = "pair int, n double, a double, b double, aa double, bb double, ab double"
    moments_df = (
        shifted_df.mapInPandas(summarize_partition, schema)
        .groupBy("pair")
        .applyInPandas(merge_partials, schema)
    )
    correlations_df = moments_df.selectExpr(
        "pair",
        "bigint(n) AS n_rows",
        "try_divide(ab, sqrt(aa) * sqrt(bb)) AS correlation",
    )
    pairs_df = create_literal_df(
        df.sparkSession, pairs, "pair int, feature_a string, feature_b string"
    )
    return (
        pairs_df.join(correlations_df, "pair", "left")
        .fillna(0, ["n_rows"])
        .drop("pair")
    )


def spearman(df: DataFrame, left: str, right: str) -> DataFrame:
    """Return one row with `n_rows` and the Spearman `correlation`, using average ranks for ties.

    Only distinct values are ranked, so even a very frequent value takes a single row.
    """
    counts_df = (
        df.select(left, right).dropna().groupBy(left, right).agg(count("*").alias("n"))
    )
    ranked_df = counts_df = materialize(counts_df, "points")
    for name in (left, right):
        totals_df = with_running_totals(
            counts_df.groupBy(name).agg(F.sum("n").alias("n")), [name], ["n"]
        )
        centered_rank = col("running_n") - (col("n") + col("total_n")) / 2
        rank_lookup_df = totals_df.select(name, centered_rank.alias(f"{name}_rank"))
        ranked_df = ranked_df.join(materialize(rank_lookup_df, "ranks"), name)

    n = col("n")
    a = col(f"{left}_rank")
    b = col(f"{right}_rank")
    denominator = sqrt(F.sum(n * a * a) * F.sum(n * b * b))
    return ranked_df.agg(
        zeroifnull(F.sum(n)).alias("n_rows"),
        try_divide(F.sum(n * a * b), denominator).alias("correlation"),
    )


def with_principal_components(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add `pc1`, `pc2`, ... by projecting centered, unscaled features onto their principal axes.

    MLlib's `PCA` neither centers its output nor fixes the sign of an axis, so its coordinates can
    flip between runs. Here the first non-zero loading of every axis is positive.
    """
    means, covariance = df.agg(
        array([avg(name) for name in features]),
        array([array([covar_pop(a, b) for b in features]) for a in features]),
    ).first()
    axes = principal_axes(np.nan_to_num(np.array(covariance, dtype=float)))
    centered = [col(name) - lit(mean) for name, mean in zip(features, means)]
    return df.withColumns(
        {
            f"pc{component}": sum(
                value * float(loading) for value, loading in zip(centered, axis)
            )
            for component, axis in enumerate(axes, start=1)
        }
    )


def principal_axes(covariance: np.ndarray) -> list[np.ndarray]:
    """Return unit eigenvectors by descending eigenvalue, or the standard basis if all are tied."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    if np.ptp(eigenvalues) <= NUMERIC_TOLERANCE * eigenvalues.max():
        return list(np.eye(len(covariance)))
    return [
        axis * np.sign(axis[np.abs(axis) > NUMERIC_TOLERANCE][0])
        for axis in eigenvectors.T[::-1]
    ]
