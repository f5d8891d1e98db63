"""Train, score and inspect passenger survival models."""

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    left,
    lit,
    sequence,
    size,
    sort_array,
    substring,
    when,
)

from featureloom.functions import ColumnOrName
from featureloom.functions.text import null_if_empty
from featureloom.models.fold_study import ALL_ROWS, FitRequest, FoldStudy
from featureloom.models.passenger_features import (
    FEATURES,
    INDEXED,
    LABEL,
    TITLE_CODES,
    PassengerCategories,
    PassengerPreparer,
    feature_assembler,
)
from featureloom.models.stages import (
    CategoryIndexer,
    ChiSquareSelector,
    with_probability,
)
from featureloom.models.trees import SINGLE_TREE, TreeSettings, extract_leaf_paths

DECISION_THRESHOLD = 0.5


def fit_survival_model(
    passengers_df: DataFrame,
    title_codes: Mapping[str, int] = TITLE_CODES,
    k: int = len(FEATURES),
    settings: TreeSettings = TreeSettings(),
) -> PipelineModel:
    """Fit preprocessing, top-k feature selection and a tree model in one scan of the input."""
    study = FoldStudy(passengers_df, title_codes)
    [fit] = study.fit_all([FitRequest(ALL_ROWS, k, settings)])
    return study.passenger_model(fit)


def build_survival_pipeline(
    title_codes: Mapping[str, int] = TITLE_CODES,
    k: int = len(FEATURES),
    settings: TreeSettings = TreeSettings(),
) -> Pipeline:
    """Build an unfitted pipeline with the same steps as `fit_survival_model`.

    The pipeline can be extended or passed to MLlib's `CrossValidator`. Each stage scans the input
    separately, but added features do not have to be categorical.
    """
    indexer = CategoryIndexer(outputs=INDEXED)
    selector = ChiSquareSelector(labelCol=LABEL, outputCol="selected", numTopFeatures=k)
    classifier = settings.class_estimator(featuresCol="selected", labelCol=LABEL)
    preprocessing = [PassengerPreparer(title_codes), PassengerCategories()]
    return Pipeline(
        stages=[*preprocessing, indexer, feature_assembler(), selector, classifier]
    )


def score_passengers(
    model: PipelineModel, passengers_df: DataFrame, *extra_cols: ColumnOrName
) -> DataFrame:
    """Return `passenger_id`, `extra_cols`, `probability` and `prediction` for a batch or stream."""
    scored_df = with_probability(model, passengers_df).select(
        "passenger_id", *extra_cols, "probability"
    )
    return scored_df.withColumn(
        "prediction", (col("probability") > DECISION_THRESHOLD).cast("int")
    )


def predict_survival(
    model: PipelineModel, passengers_df: DataFrame, *extra_cols: ColumnOrName
) -> DataFrame:
    """Return `passenger_id`, `extra_cols`, `probability` and the predicted `survived` label."""
    return score_passengers(model, passengers_df, *extra_cols).withColumnRenamed(
        "prediction", LABEL
    )


def selected_features(model: PipelineModel) -> list[str]:
    """Return the names of the features passed to the model's classifier."""
    return next(
        stage for stage in model.stages if isinstance(stage, VectorSlicer)
    ).getNames()


def describe_tree_nodes(study: FoldStudy, max_depth: int = 5) -> DataFrame:
    """Fit a decision tree on all rows and return each node's split, row and survivor counts."""
    settings = TreeSettings(SINGLE_TREE, max_depth)
    [fit] = study.fit_all([FitRequest(ALL_ROWS, len(FEATURES), settings)])
    cells_df = fit.trees.setLeafCol("leaf").transform(
        fit.slicer.transform(fit.trial.training_cells)
    )
    node_cells_df = cells_df.join(
        extract_leaf_paths(study.spark, [fit.trees]), "leaf"
    ).withColumn("depth", explode(sequence(lit(0), size("slots"))))

    depth = col("depth")
    feature_index = get("slots", depth)
    value = get(array(*FEATURES), feature_index).cast("int")
    goes_left = substring("path", depth + 2, 1) == "L"
    left_values = sort_array(collect_set(when(goes_left, value))).cast("array<string>")
    return node_cells_df.groupBy(
        left("path", depth + 1).alias("node_path"),
        get(lit(list(FEATURES)), feature_index).alias("feature"),
    ).agg(
        null_if_empty(concat_ws(",", left_values)).alias("left_values"),
        F.sum(col("n_positive") + col("n_negative")).alias("n_rows"),
        F.sum("n_positive").alias("n_survived"),
    )
