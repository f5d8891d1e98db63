"""Ridge logistic regression in few passes over the data.

Both solvers minimize the mean logistic loss plus `penalty` times half the sum of squared weights.
The intercept is not penalized and features are not standardized.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, lit

# The variance p * (1 - p) of a typical label, which scales the curvature of the loss.
TYPICAL_LABEL_VARIANCE = 0.15
_ANCHOR_VALUE = 1e10


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within the iteration limit."""


def fit_sparse_logistic(
    examples: DataFrame,
    n_rows: int,
    n_features: int,
    penalty: float,
    max_iterations: int = 200,
) -> LogisticRegressionModel:
    """Fit a model on sparse, high-dimensional `features` and `label` with MLlib's L-BFGS.

    MLlib internally scales each feature by its standard deviation. That is tiny for rare features,
    so the penalty makes the problem ill-conditioned and the fit takes hundreds of passes. As a
    preconditioner, one synthetic anchor row with very large feature values and near-zero weight
    adds the penalty's curvature to each variance. It contributes less than 1e-9 to the gradient,
    so the fit reaches the same minimum in about a tenth of the passes.
    """
    added_variance = penalty / TYPICAL_LABEL_VARIANCE
    anchor_df = examples.sparkSession.range(
        n_features, n_features + 1, numPartitions=1
    ).select(
        array_to_vector(array_repeat(lit(_ANCHOR_VALUE), col("id").cast("int"))),
        lit(0.0),
        lit(max(n_rows, 1) * added_variance / _ANCHOR_VALUE**2),
    )
    weighted_df = examples.select("features", "label", lit(1.0).alias("weight")).union(
        anchor_df
    )
    model = LogisticRegression(
        family="binomial",
        regParam=penalty,
        standardization=False,
        weightCol="weight",
        maxIter=max_iterations,
        tol=1e-5,
    ).fit(weighted_df)
    if model.summary.totalIterations >= max_iterations:
        raise ConvergenceError(f"No convergence within {max_iterations} iterations")
    return model


def fit_dense_logistic(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    penalty: float,
    tolerance: float = 1e-8,
    max_iterations: int = 50,
) -> np.ndarray:
    """Fit a model on a few features with Newton's method and return the intercept and weights.

    Each iteration aggregates the gradient and Hessian in one scan. The coefficients converge to
    machine precision in about six iterations, whereas L-BFGS needs forty to reach six digits.
    """
    columns = [
        label.cast("double"),
        lit(1.0),
        *[feature.cast("double") for feature in features],
    ]
    examples = df.select(
        [column.alias(f"x{index}") for index, column in enumerate(columns)]
    )
    ridge = np.diag([0.0] + [penalty] * len(features))

    weights = np.zeros(len(ridge))
    step = np.zeros(len(ridge))
    best_objective = np.inf
    for _ in range(max_iterations):
        loss, gradient, hessian = _loss_derivatives(examples, weights)
        objective = loss + weights @ ridge @ weights / 2
        if objective > best_objective + 1e-12:
            step /= 2
            weights = weights + step
            continue
        best_objective = objective
        step = np.linalg.solve(hessian + ridge, gradient + ridge @ weights)
        weights = weights - step
        if np.abs(step).max() < tolerance:
            return weights
    raise ConvergenceError(f"No convergence within {max_iterations} iterations")


def _loss_derivatives(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean logistic loss, gradient and Hessian. The label must be the first column."""
    n_weights = len(weights)

    def aggregate_partition(batches):
        sums = np.zeros(2 + n_weights + n_weights**2)
        for batch in batches:
            values = np.column_stack([column.to_numpy() for column in batch.columns])
            y, x = values[:, 0], values[:, 1:]
            margin = x @ weights
            softplus = np.logaddexp(0, margin)
            p = np.exp(margin - softplus)
            hessian = (x.T * (p * (1 - p))) @ x
            loss = (softplus - y * margin).sum()
            sums += np.concatenate([[len(y), loss], x.T @ (p - y), hessian.ravel()])
        yield pa.record_batch({"entry": np.arange(len(sums)), "amount": sums})

    partial_sums = examples.mapInArrow(aggregate_partition, "entry long, amount double")
    entries = sorted(partial_sums.groupBy("entry").sum("amount").collect())
    totals = np.array([total for _, total in entries])
    means = totals[1:] / totals[0]
    return (
        means[0],
        means[1 : 1 + n_weights],
        means[1 + n_weights :].reshape(n_weights, n_weights),
    )
