"""Imputation, derivation, indexing and selection of passenger features."""

from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from featureloom.functions.custom import null_safe_udf
from featureloom.functions.text import null_if_empty
from featureloom.models.fold_study import ALL_ROWS, N_FOLDS, FoldStudy
from featureloom.models.passenger_features import (
    INDEXED,
    LABEL,
    PassengerCategories,
    PassengerPreparation,
    PassengerPreparer,
    feature_assembler,
    impute_port,
    filter_labeled_rows,
)
from featureloom.models.stages import MeanImputer, ModeImputer, slot_names
from featureloom.operators.indexing import apply_index, build_frequency_index
from featureloom.sources.tables import read_table, read_title_codes
from featureloom.workspace import materialize, scratch_path

PREPARED_COLUMNS = (
    "sex pclass title title_code embarked age_bucket fare log_fare fare_bucket".split()
)


def read_training_passengers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read passengers whose label is 0 or 1, keeping duplicates."""
    return filter_labeled_rows(read_table(spark, sf_dir, "labeled_passengers"))


def build_passenger_study(
    spark: SparkSession, sf_dir: str, n_folds: int = N_FOLDS
) -> FoldStudy:
    """Build the cross-validation study for the training passengers."""
    return FoldStudy(
        read_training_passengers(spark, sf_dir),
        read_title_codes(spark, sf_dir),
        n_folds,
    )


def _training_and_scoring_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    train_df = read_training_passengers(spark, sf_dir).drop(LABEL)
    scoring_df = read_table(spark, sf_dir, "unlabeled_passengers")
    return train_df.withColumn("source", lit("labeled")).unionByName(
        scoring_df.withColumn("source", lit("unlabeled"))
    )


def _fit_preparation(spark: SparkSession, sf_dir: str) -> PassengerPreparation:
    preparer = PassengerPreparer(read_title_codes(spark, sf_dir))
    return preparer.fit(read_training_passengers(spark, sf_dir))


def prepare_training_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training features: title, title code, imputed port and fare, log fare and buckets."""
    prepared = _fit_preparation(spark, sf_dir).transform(
        read_training_passengers(spark, sf_dir)
    )
    return prepared.select("passenger_id", LABEL, *PREPARED_COLUMNS)


def prepare_scoring_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build features for unlabeled passengers using only saved training statistics."""
    path = scratch_path(spark, "preparation")
    _fit_preparation(spark, sf_dir).save(path)
    unlabeled = read_table(spark, sf_dir, "unlabeled_passengers")
    prepared = PassengerPreparation.load(path).transform(unlabeled)
    return prepared.select("passenger_id", *PREPARED_COLUMNS)


def impute_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing ages and fares in training and scoring rows with the training means."""
    imputer = MeanImputer(inputCols=["age", "fare"]).fit(
        read_training_passengers(spark, sf_dir)
    )
    imputed = imputer.transform(_training_and_scoring_rows(spark, sf_dir))
    return imputed.select("source", "passenger_id", "age", "fare")


def impute_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing ports in training and scoring rows with the most frequent training port."""
    imputer = ModeImputer(inputCols=["embarked"]).fit(
        read_training_passengers(spark, sf_dir)
    )
    passengers = _training_and_scoring_rows(spark, sf_dir)
    imputed = imputer.transform(
        passengers.withColumn("was_missing", null_if_empty("embarked").isNull())
    )
    return imputed.select("source", "passenger_id", "embarked", "was_missing")


def index_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index the training values of sex, class, port and the label by descending frequency."""
    train_df = read_training_passengers(spark, sf_dir).withColumn(
        "embarked", impute_port()
    )
    frequency_index = build_frequency_index(train_df, [*INDEXED, LABEL])
    return frequency_index.withColumn(
        "category_index", col("category_index").cast("int")
    )


def index_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index each label by frequency and decode it back to its original value.

    The index equals the label only when non-survivors are the majority class, so predicted
    indices must be decoded before they are reported.
    """
    train_df = read_training_passengers(spark, sf_dir)
    indexer = StringIndexer(inputCol=LABEL, outputCol="label_index").fit(train_df)
    decoder = IndexToString(
        inputCol="label_index", outputCol="decoded", labels=indexer.labels
    )
    return decoder.transform(indexer.transform(train_df)).select(
        "passenger_id",
        LABEL,
        col("label_index").cast("int"),
        col("decoded").cast("int"),
    )


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble feature vectors for training and scoring rows and expand them into columns.

    Category indices are built from the training rows only.
    """
    prepared = _fit_preparation(spark, sf_dir).transform(
        _training_and_scoring_rows(spark, sf_dir)
    )
    categorized = PassengerCategories().transform(prepared)
    frequency_index = build_frequency_index(
        categorized.filter(col("source") == "labeled"), list(INDEXED)
    )
    key_cols = ["source", "passenger_id"]
    indexed = apply_index(
        categorized, materialize(frequency_index, "dictionary"), INDEXED, key_cols
    )

    assembled = feature_assembler().transform(indexed)
    array_df = assembled.withColumn(
        "slots", vector_to_array(col("features")).cast("array<int>")
    )
    feature_names = slot_names(assembled, "features")
    return array_df.select(
        *key_cols,
        *[col("slots")[i].alias(name) for i, name in enumerate(feature_names)]
    )


def chi_square_select(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Rank the six features by a chi-square test against survival and flag the top k."""
    return build_passenger_study(spark, sf_dir, n_folds=0).feature_tests.select(
        "feature",
        "statistic",
        col("dof").cast("int"),
        "p_value",
        "place",
        (col("place") <= k).alias("selected"),
    )


def fold_feature_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the mean fare and feature ranking of each fold's training set to assess stability."""
    study = build_passenger_study(spark, sf_dir)
    folds = study.summary.filter(
        (col("trial") != ALL_ROWS) & col("mean_fare").isNotNull()
    )
    return study.feature_tests.join(folds, "trial").select(
        col("trial").alias("fold"),
        "feature",
        "n_train",
        "mean_fare",
        "statistic",
        "place",
    )


def apply_custom_function(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each passenger's surname and its length using two chained Python UDFs."""
    surname_udf = null_safe_udf(lambda name: name.partition(",")[0], "string")
    length_udf = null_safe_udf(len, "int")
    return read_table(spark, sf_dir, "labeled_passengers").select(
        "passenger_id",
        surname_udf("full_name").alias("surname"),
        length_udf(surname_udf("full_name")).alias("surname_length"),
    )
