"""Gini decision trees and random forests for binary labels, and leaf path extraction."""

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_extract

from featureloom.operators.sizing import map_concurrently
from featureloom.workspace import scratch_path

TreeModel = DecisionTreeRegressionModel | RandomForestRegressionModel

FOREST = "random_forest"
SINGLE_TREE = "decision_tree"
DEFAULT_BINS = 32
# Information gain below this threshold is floating-point noise.
MIN_GAIN = 1e-12


class _AutoMaxBinsMixin:
    """Increases a tree classifier's `maxBins` to cover the highest categorical cardinality."""

    def _fit(self, dataset: DataFrame) -> Model:
        attrs = (
            dataset.schema[self.getFeaturesCol()]
            .metadata.get("ml_attr", {})
            .get("attrs", {})
        )
        cardinalities = [
            attr.get("num_vals", len(attr.get("vals", [])))
            for attr in attrs.get("nominal", [])
        ]
        estimator = self.copy({self.maxBins: max([self.getMaxBins(), *cardinalities])})
        return super(_AutoMaxBinsMixin, estimator)._fit(dataset)


class _ForestClassifier(_AutoMaxBinsMixin, RandomForestClassifier):
    pass


class _TreeClassifier(_AutoMaxBinsMixin, DecisionTreeClassifier):
    pass


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a Gini random forest or decision tree.

    The seed is fixed because PySpark's default varies between runs.
    """

    kind: str = FOREST
    max_depth: int = 5
    n_trees: int = 20
    seed: int = 7

    def __post_init__(self):
        if self.kind not in (FOREST, SINGLE_TREE):
            raise ValueError(f"Unknown kind of tree model: {self.kind}")

    def probability_estimator(
        self, max_bins: int = DEFAULT_BINS, **column_params: str
    ) -> Estimator:
        """Build a regressor whose `probability` is the mean positive rate of a row's leaves.

        The variance of a binary label, p(1 - p), is half its Gini impurity, so MLlib's regression
        trees are equivalent to Gini trees. They rank rows better than its classification trees,
        which merge leaves that predict the same class even if their positive rates differ, and
        which search categories in count order and so can miss the best subset.
        """
        params = self._shared(max_bins) | {
            "predictionCol": "probability",
            **column_params,
        }
        if self.kind == FOREST:
            return RandomForestRegressor(**self._forest(), **params)
        return DecisionTreeRegressor(**params)

    def class_estimator(self, **column_params: str) -> Estimator:
        """Build an MLlib classifier with these settings, compatible with MLlib's evaluators."""
        params = self._shared(DEFAULT_BINS) | {"impurity": "gini", **column_params}
        if self.kind == FOREST:
            return _ForestClassifier(**self._forest(), **params)
        return _TreeClassifier(**params)

    def _shared(self, max_bins: int) -> dict:
        return {
            "maxDepth": self.max_depth,
            "maxBins": max_bins,
            "minInfoGain": MIN_GAIN,
            "seed": self.seed,
        }

    def _forest(self) -> dict:
        return {"numTrees": self.n_trees, "featureSubsetStrategy": "sqrt"}


def extract_leaf_paths(spark: SparkSession, models: Sequence[TreeModel]) -> DataFrame:
    """Return one row per `model` index, `tree` and `leaf`. Leaf indexes match MLlib's `leafCol`.

    `path` is 'T' followed by 'L' or 'R' for each split. In root-to-leaf order, `rates` holds each
    node's positive rate and `slots` each split's feature index. PySpark exposes nodes only in a
    saved model, so the models are saved first. They must be all forests or all decision trees.
    """
    models_dir = scratch_path(spark, "trees")
    map_concurrently(
        spark, lambda i: models[i].save(f"{models_dir}/{i}"), range(len(models))
    )
    saved_df = spark.read.parquet(f"{models_dir}/*/data")
    model_index = regexp_extract("_metadata.file_path", r"/(\d+)/data/[^/]+$", 1).cast(
        "int"
    )
    fields = (
        ["treeID AS tree", "nodeData.*"]
        if "treeID" in saved_df.columns
        else ["0 AS tree", "*"]
    )
    nodes_df = saved_df.select(model_index.alias("model"), *map(expr, fields)).select(
        "model",
        "tree",
        "id",
        "prediction",
        "leftChild",
        "rightChild",
        "split.featureIndex",
    )

    def extract_model_paths(nodes_pdf: pd.DataFrame) -> pd.DataFrame:
        nodes_by_id = {(node.tree, node.id): node for node in nodes_pdf.itertuples()}

        def traverse(node, path, rates, feature_indexes):
            rates = [*rates, node.prediction]
            if node.leftChild < 0:
                yield path, rates, feature_indexes
            else:
                feature_indexes = [*feature_indexes, node.featureIndex]
                yield from traverse(
                    nodes_by_id[node.tree, node.leftChild],
                    path + "L",
                    rates,
                    feature_indexes,
                )
                yield from traverse(
                    nodes_by_id[node.tree, node.rightChild],
                    path + "R",
                    rates,
                    feature_indexes,
                )

        return pd.DataFrame(
            (root.model, root.tree, leaf_index, *path_fields)
            for root in nodes_by_id.values()
            if root.id == 0
            for leaf_index, path_fields in enumerate(traverse(root, "T", [], []))
        )

    # Each group holds one model, so its size is bounded by the tree depth and number of trees.
    schema = "model int, tree int, leaf int, path string, rates array<double>, slots array<int>"
    return nodes_df.groupBy("model").applyInPandas(extract_model_paths, schema)
