"""General-purpose `pyspark.ml` stages that can be saved and loaded like the built-in ones."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    size,
    zip_with,
)

from featureloom.functions import collection_literal
from featureloom.functions.numeric import valid_or_null, round_mean
from featureloom.functions.text import to_category_string, null_if_empty
from featureloom.operators.chi_square import rank_features
from featureloom.operators.ordering import top_k
from featureloom.operators.profile import count_categories
from featureloom.operators.sizing import collect_bounded

MAX_COLLECTED_CATEGORIES = 1_000_000


def param(name: str, doc: str) -> Param:
    """Declare a parameter on a stage class."""
    return Param(Params._dummy(), name, doc)


def nominal_metadata(n_values: int) -> dict:
    """Build MLlib metadata that marks a double column with codes 0 to n - 1 as nominal."""
    return {"ml_attr": {"type": "nominal", "num_vals": n_values}}


def with_probability(model: Transformer, df: DataFrame) -> DataFrame:
    """Apply a model and set `probability` to the positive-class probability."""
    scored_df = model.transform(df)
    if isinstance(scored_df.schema["probability"].dataType, VectorUDT):
        return scored_df.withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    return scored_df


def slot_names(df: DataFrame, vector_col: str) -> list[str]:
    """Return the feature names from a vector column's metadata, in index order."""
    attr_groups = df.schema[vector_col].metadata["ml_attr"]["attrs"].values()
    indexed_names = sorted(
        (attr["idx"], attr["name"]) for group in attr_groups for attr in group
    )
    return [name for _, name in indexed_names]


def collect_top_categories(
    counts: DataFrame, group_cols: Sequence[str], limit: int | None = None
) -> dict[tuple, list[str]]:
    """Collect each group's categories by descending `n_rows`, keeping the top `limit` if given.

    The lists are stored in a model, so this raises rather than truncates if they are too large.
    """
    top_df = (
        counts
        if limit is None
        else top_k(counts, group_cols, [desc("n_rows"), "category"], limit)
    )
    entries = top_df.select(*group_cols, -col("n_rows"), "category")
    categories_by_group: dict[tuple, list[str]] = {}
    for *group, _, category in sorted(
        collect_bounded(entries, MAX_COLLECTED_CATEGORIES, "categories")
    ):
        categories_by_group.setdefault(tuple(group), []).append(category)
    return categories_by_group


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that store all state in params, passed as keyword arguments."""

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**kwargs)


class ImputerModel(Model, Stage):
    """Imputes missing values with a constant per column.

    Strings are missing if null or empty; numbers if null, non-finite or equal to the sentinel.
    """

    fills = param("fills", "the replacement for each column")
    sentinel = param("sentinel", "the number that marks a missing value, or None")

    def __init__(self, sentinel: float | None = 0.0, **kwargs):
        super().__init__(sentinel=sentinel, **kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sentinel = self.getOrDefault(self.sentinel)
        imputed_cols = {}
        for name, fill in self.getOrDefault(self.fills).items():
            valid_value = (
                null_if_empty(name)
                if isinstance(fill, str)
                else valid_or_null(name, sentinel)
            )
            imputed_cols[name] = coalesce(valid_value, lit(fill))
        return dataset.withColumns(imputed_cols)


def _validate_fill_values(fill_values: dict) -> dict:
    empty_cols = [name for name, fill in fill_values.items() if fill is None]
    if empty_cols:
        raise ValueError(
            f"The training rows have no known {' and no known '.join(empty_cols)}"
        )
    return fill_values


class MeanImputer(Estimator, Stage, HasInputCols):
    """Computes the mean of each column's non-missing values in one scan."""

    sentinel = param("sentinel", "the number that marks a missing value, or None")
    places = param(
        "places", "the decimal places of a mean, or None to leave it unrounded"
    )
    fallback = param(
        "fallback", "the fill of a column without known values, or None to fail"
    )

    def __init__(
        self,
        sentinel: float | None = 0.0,
        places: int | None = 2,
        fallback: float | None = None,
        **kwargs,
    ):
        super().__init__(sentinel=sentinel, places=places, fallback=fallback, **kwargs)

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        sentinel, places, fallback = map(
            self.getOrDefault, ("sentinel", "places", "fallback")
        )

        def build_fill_expr(name: str) -> Column:
            mean = avg(valid_or_null(name, sentinel))
            rounded = mean if places is None else round_mean(mean, places)
            return coalesce(rounded, lit(fallback)).alias(name)

        means = dataset.agg(*map(build_fill_expr, self.getInputCols())).first().asDict()
        return ImputerModel(sentinel, fills=_validate_fill_values(means))


class ModeImputer(Estimator, Stage, HasInputCols):
    """Finds each string column's most frequent non-empty value, breaking ties lexicographically."""

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        counts = count_categories(dataset, self.getInputCols()).filter(
            col("category") != ""
        )
        top_categories = collect_top_categories(counts, ["feature"], limit=1)
        modes = {
            name: top_categories.get((name,), [None])[0] for name in self.getInputCols()
        }
        return ImputerModel(fills=_validate_fill_values(modes))


class CategoryIndexModel(Model, Stage):
    """Encodes values by vocabulary index. Out-of-vocabulary values share one extra, final index."""

    outputs = param("outputs", "the index column for each input column")
    categories = param("categories", "the listed values of each input column, as text")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        outputs = self.getOrDefault(self.outputs)
        categories = self.getOrDefault(self.categories)
        # One lookup expression per column would generate a method too large to JIT-compile.
        codes = zip_with(
            array([to_category_string(name) for name in outputs]),
            collection_literal(
                [categories[name] for name in outputs], "array<array<string>>"
            ),
            lambda value, vocab: pmod(
                array_position(vocab, value) - 1, size(vocab) + 1
            ),
        )
        index_cols = [
            col("_codes")[i].alias(
                output, metadata=nominal_metadata(len(categories[name]) + 1)
            )
            for i, (name, output) in enumerate(outputs.items())
        ]
        encoded_df = dataset.withColumn("_codes", codes.cast("array<double>"))
        return encoded_df.select("*", *index_cols).drop("_codes")


class CategoryIndexer(Estimator, Stage):
    """Builds each column's vocabulary by descending frequency, breaking ties lexicographically.

    `maxCategories` limits the values collected per column, regardless of its cardinality.
    """

    outputs = param("outputs", "the index column for each input column")
    maxCategories = param(
        "maxCategories", "how many values of a column get their own number"
    )

    def __init__(self, maxCategories: int | None = None, **kwargs):
        super().__init__(maxCategories=maxCategories, **kwargs)

    def _fit(self, dataset: DataFrame) -> CategoryIndexModel:
        outputs = self.getOrDefault(self.outputs)
        limit = self.getOrDefault(self.maxCategories)
        top_categories = collect_top_categories(
            count_categories(dataset, list(outputs)), ["feature"], limit
        )
        vocabs = {name: top_categories.get((name,), []) for name in outputs}
        return CategoryIndexModel(outputs=outputs, categories=vocabs)


class ChiSquareSelector(Estimator, Stage, HasFeaturesCol, HasLabelCol, HasOutputCol):
    """Selects the top named features of a vector column, as ranked by `rank_features`."""

    numTopFeatures = param("numTopFeatures", "how many features to keep")

    def _fit(self, dataset: DataFrame) -> VectorSlicer:
        features_col = self.getFeaturesCol()
        label_col = self.getLabelCol()
        names = slot_names(dataset, features_col)
        values = vector_to_array(col(features_col))
        df = dataset.select(
            label_col, *[values[i].alias(name) for i, name in enumerate(names)]
        )
        ranks = dict(
            rank_features(df, names, label_col).select("feature", "place").collect()
        )
        selected = [
            name
            for name in names
            if ranks[name] <= self.getOrDefault(self.numTopFeatures)
        ]
        return VectorSlicer(
            inputCol=features_col, outputCol=self.getOutputCol(), names=selected
        )
