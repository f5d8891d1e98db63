"""Definitions and preprocessing stages for the six passenger survival features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from featureloom.functions import ColumnOrName
from featureloom.functions.numeric import bucketize, valid_or_null, log10_rounded
from featureloom.functions.text import (
    to_category_string,
    extract_title,
    map_codes,
    null_if_empty,
)
from featureloom.models.stages import MeanImputer, Stage, nominal_metadata, param

LABEL = "survived"
FEATURES = (
    "sex_index",
    "title_code",
    "class_index",
    "port_index",
    "age_bucket",
    "fare_bucket",
)
# Maps each frequency-indexed input column to its output feature.
INDEXED = {"sex": "sex_index", "pclass": "class_index", "embarked": "port_index"}

# Bucket boundaries, in years for age and in log10 units for fare.
AGE_SPLITS = (13, 18, 23, 29, 34, 43)
LOG_FARE_SPLITS = (0.9, 1.2, 1.5)
DEFAULT_PORT = "S"
MISSING_AGE_POLICIES = ("zero", "mean", "drop")

# Titles by group: officers, nobility, married women, unmarried women, men and boys.
TITLE_GROUPS = {
    1: ("Capt", "Col", "Major", "Dr", "Rev"),
    2: ("Jonkheer", "Don", "Dona", "Sir", "Lady", "the Countess"),
    3: ("Mrs", "Mme", "Ms"),
    4: ("Miss", "Mlle"),
    5: ("Mr",),
    6: ("Master",),
}
TITLE_CODES = {title: code for code, titles in TITLE_GROUPS.items() for title in titles}


@dataclass(frozen=True)
class FeatureSettings:
    """Feature engineering settings, stored in the fitted model and persisted with it.

    Missing ages are imputed with 0 under the 'zero' policy and with the training mean otherwise.
    The 'drop' policy also excludes passengers with a missing age from training.
    """

    age_policy: str = "zero"
    age_splits: Sequence[float] = AGE_SPLITS
    log_fare_splits: Sequence[float] = LOG_FARE_SPLITS
    default_port: str = DEFAULT_PORT

    def __post_init__(self):
        if self.age_policy not in MISSING_AGE_POLICIES:
            raise ValueError(f"Unknown age policy: {self.age_policy}")
        for splits in (self.age_splits, self.log_fare_splits):
            if not splits or not all(low < high for low, high in pairwise(splits)):
                raise ValueError(
                    f"Bucket splits must be given and must rise: {list(splits)}"
                )


def filter_labeled_rows(passengers: DataFrame) -> DataFrame:
    """Return the rows with a valid training label (0 or 1)."""
    return passengers.filter(col(LABEL).isin(0, 1))


def age_bucket(
    age: ColumnOrName, splits: Sequence[float] = AGE_SPLITS, fill_value: float = 0.0
) -> Column:
    """Bucketize the age. By default a missing age is imputed with 0, in the youngest bucket."""
    return bucketize(coalesce(valid_or_null(age), lit(fill_value)), splits)


def fare_bucket(
    fare: ColumnOrName, splits: Sequence[float] = LOG_FARE_SPLITS
) -> Column:
    """Bucketize the log10 fare, returning null unless the fare is positive."""
    return bucketize(log10_rounded(fare), splits)


def impute_port(default: str = DEFAULT_PORT) -> Column:
    """Return `embarked`, replacing null or empty values with the default port."""
    return coalesce(null_if_empty("embarked"), lit(default))


def with_fixed_features(
    passengers: DataFrame,
    title_codes: Mapping[str, int],
    settings: FeatureSettings = FeatureSettings(),
    fill_age: float = 0.0,
) -> DataFrame:
    """Add the stateless features: `title`, `title_code`, `age_bucket` and the imputed port."""
    if "title" not in passengers.columns:
        passengers = passengers.withColumn("title", extract_title("full_name"))
    return passengers.withColumns(
        {
            "title_code": map_codes("title", title_codes),
            "embarked": impute_port(settings.default_port),
            "age_bucket": age_bucket("age", settings.age_splits, fill_age),
        }
    )


def feature_assembler() -> VectorAssembler:
    """Build an assembler that combines the six features into `features`, preserving their names."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")


class PassengerStage(Stage):
    """Base class for stages configured by `FeatureSettings`."""

    settings = param(
        "settings", "the fields of the feature settings that are not the default"
    )

    def __init__(self, **kwargs):
        super().__init__(**{"settings": {}} | kwargs)

    def feature_settings(self) -> FeatureSettings:
        return FeatureSettings(**self.getOrDefault(self.settings))


class PassengerPreparation(Model, PassengerStage):
    """Adds the stateless features, imputes the fare, and adds `log_fare` and `fare_bucket`."""

    titleCodes = param("titleCodes", "the group code of each title")
    meanFare = param("meanFare", "the training mean that replaces a missing fare")
    fillAge = param("fillAge", "the age that replaces a missing one")

    def __init__(self, fillAge: float = 0.0, **kwargs):
        super().__init__(fillAge=fillAge, **kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        title_codes, mean_fare, fill_age = map(
            self.getOrDefault, ("titleCodes", "meanFare", "fillAge")
        )
        settings = self.feature_settings()
        return (
            with_fixed_features(dataset, title_codes, settings, fill_age)
            .withColumn("fare", coalesce(valid_or_null("fare"), lit(mean_fare)))
            .withColumn("log_fare", log10_rounded("fare"))
            .withColumn("fare_bucket", bucketize("log_fare", settings.log_fare_splits))
        )


class PassengerPreparer(Estimator, Stage):
    """Computes the mean fare for imputation. Raises if every training fare is missing."""

    titleCodes = param("titleCodes", "the group code of each title")

    def __init__(self, titleCodes: Mapping[str, int] = TITLE_CODES):
        super().__init__(titleCodes=dict(titleCodes))

    def _fit(self, dataset: DataFrame) -> PassengerPreparation:
        fill_values = MeanImputer(inputCols=["fare"]).fit(dataset).getOrDefault("fills")
        title_codes = self.getOrDefault(self.titleCodes)
        return PassengerPreparation(
            titleCodes=title_codes, meanFare=fill_values["fare"]
        )


class PassengerCategories(Transformer, PassengerStage):
    """Converts prepared columns to non-null categories and marks the buckets as nominal.

    Fares with an undefined logarithm go into an extra, final bucket.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        string_cols = {name: to_category_string(name) for name in INDEXED}
        bucket_cols = {
            name: col(name).cast("double") for name in ("age_bucket", "fare_bucket")
        }
        settings = self.feature_settings()
        invalid_fare_bucket = len(settings.log_fare_splits) + 1
        return (
            dataset.withColumns(string_cols | bucket_cols)
            .fillna(invalid_fare_bucket, "fare_bucket")
            .withMetadata("age_bucket", nominal_metadata(len(settings.age_splits) + 1))
            .withMetadata("fare_bucket", nominal_metadata(invalid_fare_bucket + 1))
        )
