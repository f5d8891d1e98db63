"""Click models over all 39 ad features. Model size does not grow with feature cardinality."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from featureloom.models.logistic import fit_sparse_logistic
from featureloom.models.stages import CategoryIndexer, MeanImputer, with_probability
from featureloom.models.trees import DEFAULT_BINS, TreeSettings
from featureloom.operators.sizing import (
    get_training_partition_count,
    get_partition_count,
)
from featureloom.sources.click_log import CATEGORICAL_FEATURES, INTEGER_FEATURES
from featureloom.workspace import checkpoint

HASH_SLOTS = 2**16
PENALTY = 0.003
# Probabilities are clipped to [epsilon, 1 - epsilon] to keep their logarithms finite.
PROBABILITY_EPSILON = 1e-12


def click_label() -> Column:
    """Return the `label` column: 1.0 for a click and 0.0 otherwise."""
    return col("clicked").eqNullSafe(1).cast("double").alias("label")


def integer_imputer() -> MeanImputer:
    """Build an imputer that fills null integers with the unrounded mean; zero is a valid count."""
    return MeanImputer(
        inputCols=list(INTEGER_FEATURES), sentinel=None, places=None, fallback=0.0
    )


def hashed_encoder(n_slots: int = HASH_SLOTS) -> PipelineModel:
    """Build a stateless encoder that hashes any category, including unseen ones, into `features`.

    Integers are log-transformed. The transform maps null, negative and zero to the same value,
    so an extra categorical feature distinguishes them.
    """
    log_exprs = {
        f"{name}_log": f"log1p(greatest({name}, 0))" for name in INTEGER_FEATURES
    }
    kind_exprs = {
        f"{name}_kind": f"CASE WHEN {name} IS NULL THEN 'missing' "
        f"WHEN {name} < 0 THEN 'negative' WHEN {name} = 0 THEN 'zero' END"
        for name in INTEGER_FEATURES
    }
    derived_exprs = log_exprs | kind_exprs
    columns = ", ".join(f"{expr} AS {name}" for name, expr in derived_exprs.items())
    hasher = FeatureHasher(
        numFeatures=n_slots,
        inputCols=[*derived_exprs, *CATEGORICAL_FEATURES],
        outputCol="features",
    )
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"), hasher]
    )


def repartition_for_fit(df: DataFrame, n_rows: int, n_slices: int = 1) -> DataFrame:
    """Repartition and sort by `log_pos`, so a fit is independent of file layout and cluster size.

    If `df` is one of `n_slices` equal slices of a log with `n_rows` rows, it gets a proportional
    share of the full log's partition count.
    """
    n_partitions = get_partition_count(get_training_partition_count(n_rows), n_slices)
    return df.repartition(n_partitions, "log_pos").sortWithinPartitions("log_pos")


def fit_click_model(
    impressions: DataFrame,
    penalty: float = PENALTY,
    n_slots: int = HASH_SLOTS,
    n_rows: int | None = None,
) -> PipelineModel:
    """Fit a ridge logistic regression on hashed features, using only built-in stages.

    Pass `n_rows`, if known, to avoid an extra scan.
    """
    n_rows = impressions.count() if n_rows is None else n_rows
    encoder = hashed_encoder(n_slots)
    encoded_df = encoder.transform(repartition_for_fit(impressions, n_rows))
    examples = checkpoint(encoded_df.select("features", click_label()))
    return PipelineModel(
        [*encoder.stages, fit_sparse_logistic(examples, n_rows, n_slots, penalty)]
    )


def fit_click_forest(
    impressions: DataFrame,
    settings: TreeSettings = TreeSettings(),
    n_rows: int | None = None,
) -> PipelineModel:
    """Fit a forest on mean-imputed integers and each feature's 31 most frequent categories.

    All rarer and unseen values of a feature map to one additional category.
    """
    index_cols = {name: f"{name}_index" for name in CATEGORICAL_FEATURES}
    encoder_stages = [
        integer_imputer().fit(impressions),
        CategoryIndexer(outputs=index_cols, maxCategories=DEFAULT_BINS - 1).fit(
            impressions
        ),
        VectorAssembler(
            inputCols=[*INTEGER_FEATURES, *index_cols.values()], outputCol="features"
        ),
    ]
    n_rows = impressions.count() if n_rows is None else n_rows
    encoded_df = PipelineModel(encoder_stages).transform(
        repartition_for_fit(impressions, n_rows)
    )
    examples = checkpoint(encoded_df.select("features", click_label()))
    return PipelineModel(
        [*encoder_stages, settings.probability_estimator().fit(examples)]
    )


def clipped_probability() -> Column:
    """Clip `probability` to lie strictly between 0 and 1."""
    lower_clipped = greatest("probability", lit(PROBABILITY_EPSILON))
    return least(lower_clipped, lit(1 - PROBABILITY_EPSILON)).alias("probability")


def score_clicks(model: PipelineModel, impressions: DataFrame) -> DataFrame:
    """Return `log_pos`, the actual `clicked` and the predicted `probability` per impression."""
    return with_probability(model, impressions).select(
        "log_pos", "clicked", clipped_probability()
    )
