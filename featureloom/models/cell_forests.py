"""Gini random forests on pre-aggregated rows (cells), with many forests trained level-wise at once.

Poisson bootstrapping gives each row a Poisson(1) weight, so n identical rows have a total weight
of Poisson(n). One draw per tree, cell and label is therefore equivalent to bootstrapping the
individual rows, and the cost depends only on the number of cells.

Nodes use binary heap numbering: the root is 1, and the children of n are 2n and 2n + 1.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    from_json,
    lit,
    when,
    xxhash64,
)

from featureloom.models.stages import Stage, param
from featureloom.models.trees import MIN_GAIN
from featureloom.operators.metrics import CLASS_COUNT_COLUMNS
from featureloom.operators.ordering import top_k
from featureloom.operators.sizing import get_partition_count, union_all
from featureloom.workspace import materialize, temporary_tables

MAX_DEPTH = 30
SAMPLED_CELLS_PER_TASK = 100_000

_TREE_KEY = ["model", "tree"]
_NODE_KEY = [*_TREE_KEY, "node"]
_NODE_TYPE = "struct<rate: double, slot: int, threshold: double, lefts: array<double>, child: int>"
_FOREST_TYPE = f"array<array<{_NODE_TYPE}>>"


def _goes_right_sql(split: str, features: str) -> str:
    """Build SQL that returns 1 if a row goes right at a split. Unseen categories go right."""
    value = f"{features}[{split}.slot]"
    return f"int(coalesce({value} > {split}.threshold, NOT array_contains({split}.lefts, {value})))"


def _probability_sql(trees: str, max_depth: int | str, features: str) -> str:
    """Build SQL that averages the positive rate of the leaf a row reaches in each tree."""
    child = f"tree[node.child + {_goes_right_sql('node', features)}]"
    leaf = (
        f"aggregate(array_repeat(0, {max_depth}), tree[0], "
        f"(node, step) -> if(node.slot IS NULL, node, {child}))"
    )
    return (
        f"aggregate({trees}, 0D, (total, tree) -> total + {leaf}.rate) / size({trees})"
    )


class ForestModel(Model, Stage, HasFeaturesCol):
    """Random forest model that adds `probability`, the mean leaf positive rate across trees."""

    trees = param("trees", "the nodes of each tree, level by level, as JSON")
    maxDepth = param("maxDepth", "the most splits between a root and a leaf")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        mean_rate = _probability_sql(
            "_trees", self.getOrDefault(self.maxDepth), "point"
        )
        trees = from_json(lit(self.getOrDefault(self.trees)), _FOREST_TYPE)
        # Wrap the features in an array so the vector is converted once per row, not once per split.
        inputs = {
            "_trees": trees,
            "_point": array(vector_to_array(col(self.getFeaturesCol()))),
        }
        probability = expr(f"transform(_point, point -> {mean_rate})[0]")
        return (
            dataset.withColumns(inputs)
            .withColumn("probability", probability)
            .drop(*inputs)
        )


def fit_forests(cells: DataFrame) -> dict[int, str]:
    """Fit one forest per `model` id and return a mapping from id to `ForestModel.trees` JSON.

    A cell is a distinct feature vector (`point`) with its `n_positive` and `n_negative` row counts.
    It also has its model's `seed`, `n_trees` and `max_depth`, and `ordered` flags for the features
    that are split by threshold. Each forest depends only on its own cells and hyperparameters.
    """
    with temporary_tables(cells.sparkSession):
        cells = materialize(cells, "forest-cells")
        params_check = expr(
            f"every(n_trees > 0 AND max_depth BETWEEN 0 AND {MAX_DEPTH})"
        )
        n_sampled, max_depth, is_valid = cells.agg(
            F.sum("n_trees"), F.max("max_depth"), params_check
        ).first()
        if n_sampled is None:
            return {}
        if not is_valid:
            raise ValueError(
                f"A forest needs at least one tree and a depth from 0 to {MAX_DEPTH}"
            )
        n_partitions = get_partition_count(n_sampled, SAMPLED_CELLS_PER_TASK)
        cells = cells.repartitionByRange(n_partitions, "model", "point")
        samples = materialize(_bootstrap(cells), "samples")
        # A tree with an empty bootstrap sample falls back to the overall positive rate.
        rate = "try_divide(sum(ones), sum(weight)), sum(n_positive) / sum(n_positive + n_negative)"
        roots = samples.groupBy(_NODE_KEY).agg(expr(f"coalesce({rate}) AS rate"))

        samples, level_splits = (
            samples.filter("weight > 0 AND max_depth > 0").drop(*CLASS_COUNT_COLUMNS),
            [],
        )
        while True:
            level_splits.append(materialize(_find_best_splits(samples), "splits"))
            if len(level_splits) >= max_depth or level_splits[-1].isEmpty():
                return dict(_assemble_forests(roots, union_all(level_splits)).collect())
            active_samples = samples.filter(col("max_depth") > len(level_splits)).join(
                level_splits[-1], _NODE_KEY
            )
            child = expr(f"2 * node + {_goes_right_sql('split', 'point')}")
            samples = materialize(
                active_samples.withColumn("node", child).drop("split"), "samples"
            )


def score_cells(blocks: DataFrame) -> DataFrame:
    """Score cells for many forests at once, returning `model`, `score` and class counts per cell.

    Each row of `blocks` has a model's `trees` and `max_depth`, and an array of `cells`, each with
    its feature vector (`point`).
    """
    score = _probability_sql("trees", "max_depth", "cell.point")
    counts = ", ".join(f"cell.{name} AS {name}" for name in CLASS_COUNT_COLUMNS)
    return blocks.withColumn("trees", from_json("trees", _FOREST_TYPE)).selectExpr(
        "model", f"inline(transform(cells, cell -> struct({score} AS score, {counts})))"
    )


def _bootstrap(cells: DataFrame) -> DataFrame:
    """Draw a Poisson bootstrap sample per `tree` and assign every cell to the root node.

    `weight` is the cell's sampled row count, and `ones` is its sampled positive count.
    """

    def draw_weights(batches):
        for batch in batches:
            columns = (
                batch[name].to_pylist()
                for name in ("key", "n_trees", *CLASS_COUNT_COLUMNS)
            )
            draws = [
                np.random.default_rng(key % 2**64)
                .poisson(counts, (n_trees, 2))
                .tolist()
                for key, n_trees, *counts in zip(*columns)
            ]
            yield batch.append_column(
                "draws", pa.array(draws, pa.list_(pa.list_(pa.int64())))
            )

    seeded = cells.withColumn("key", xxhash64("seed", "point"))
    sampled = seeded.mapInArrow(
        draw_weights, f"{seeded.schema.toDDL()}, draws array<array<long>>"
    )
    return sampled.selectExpr(
        *cells.columns, "posexplode(draws) AS (tree, drawn)"
    ).selectExpr(
        *cells.columns,
        "tree",
        "1L AS node",
        "drawn[0] AS ones",
        "drawn[0] + drawn[1] AS weight",
    )


def _find_best_splits(samples: DataFrame) -> DataFrame:
    """Return the best `split` for each node where a sampled feature reduces Gini impurity.

    Each node samples ceil(sqrt(n_features)) features. With binary labels, the best category subset
    is a prefix of the categories sorted by positive rate, so cumulative sums cover every useful
    split.
    """
    sampled_features = (
        "slice(sort_array(transform(point, (value, slot) -> "
        "named_struct('lot', xxhash64(seed, tree, node, slot), 'slot', slot))), "
        "1, int(ceil(sqrt(size(point))))).slot"
    )
    histograms = (
        samples.selectExpr("*", f"explode({sampled_features}) AS slot")
        .selectExpr("*", "point[slot] AS value", "ordered[slot] AS is_ordered")
        .groupBy(*_NODE_KEY, "slot", "is_ordered", "value")
        .agg(expr("sum(weight) AS weight"), expr("sum(ones) AS ones"))
    )
    feature_window = f"PARTITION BY {', '.join(_NODE_KEY)}, slot"
    ordered_window = (
        f"{feature_window} ORDER BY if(is_ordered, value, ones / weight), value"
    )
    cumulative_sums = histograms.repartition(*_NODE_KEY).selectExpr(
        "*",
        f"sum(weight) OVER ({ordered_window}) AS n_left",
        f"sum(ones) OVER ({ordered_window}) AS ones_left",
        f"lead(value) OVER ({ordered_window}) AS next_value",
        f"sum(weight) OVER ({feature_window}) AS n",
        f"sum(ones) OVER ({feature_window}) AS n_ones",
    )
    candidate_splits = cumulative_sums.selectExpr(
        "*",
        "array(ones_left / n_left, try_divide(n_ones - ones_left, n - n_left)) AS rates",
        "if(is_ordered, (value + next_value) / 2, NULL) AS threshold",
    ).selectExpr(
        "*", "n_left / n * ((n - n_left) / n) * pow(rates[0] - rates[1], 2) AS gain"
    )
    best_by_feature = candidate_splits.groupBy(*_NODE_KEY, "slot").agg(
        expr("max(struct(gain, n_left, threshold, rates)) AS best"),
        expr(
            "collect_list(struct(value, n_left)) FILTER (WHERE NOT is_ordered) AS categories"
        ),
    )
    valid_splits = best_by_feature.filter(col("best.gain") >= MIN_GAIN)
    left_categories = "sort_array(filter(categories, category -> category.n_left <= best.n_left).value)"
    return top_k(valid_splits, _NODE_KEY, [desc("best.gain"), "slot"], 1).selectExpr(
        *_NODE_KEY,
        f"struct(slot, best.threshold, {left_categories} AS lefts, best.rates) AS split",
    )


def _assemble_forests(roots: DataFrame, splits: DataFrame) -> DataFrame:
    """Return one row per `model` with its trees serialized as JSON.

    Each group holds a single model, so its size is bounded by that model's depth and tree count.
    """
    children = splits.selectExpr(*_NODE_KEY, "posexplode(split.rates) AS (side, rate)")
    nodes = roots.unionByName(
        children.selectExpr(*_TREE_KEY, "2 * node + side AS node", "rate")
    )
    # In level order, the children of a tree's i-th split are at indices 2i - 1 and 2i.
    left_child_idx = (
        2 * count("split").over(Window.partitionBy(_TREE_KEY).orderBy("node")) - 1
    )
    entry = "struct(rate, split.slot, split.threshold, split.lefts, child) AS entry"
    return (
        nodes.join(splits, _NODE_KEY, "left")
        .repartition("model")
        .withColumn("child", when(col("split").isNotNull(), left_child_idx))
        .groupBy(_TREE_KEY)
        .agg(expr(f"sort_array(collect_list(struct(node, {entry}))).entry AS nodes"))
        .groupBy("model")
        .agg(expr("to_json(sort_array(collect_list(struct(tree, nodes))).nodes)"))
    )
