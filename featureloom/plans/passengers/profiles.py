"""Profiling jobs for passenger feature distributions and their relationship to survival."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10, when, zeroifnull

from featureloom.functions.numeric import (
    finite_or_null,
    valid_or_null,
    mean_of_valid,
    pearson,
    format_ratio,
    round_mean,
)
from featureloom.functions.text import to_category_string, extract_title, map_codes
from featureloom.models.passenger_features import (
    LABEL,
    age_bucket,
    fare_bucket,
    impute_port,
    filter_labeled_rows,
)
from featureloom.operators.correlation import spearman, with_principal_components
from featureloom.operators.metrics import (
    CLASS_COUNT_COLUMNS,
    compute_roc_auc,
    compute_roc_curve,
    count_labels_by_score,
)
from featureloom.operators.ordering import with_running_totals
from featureloom.operators.profile import (
    unpivot_categories,
    compute_histograms,
    label_rates,
    label_rates_by_category,
    means_excluding_sentinel,
    count_categories_by_table,
    fill_missing_keys,
)
from featureloom.plans.passengers.features import read_training_passengers
from featureloom.plans.passengers.files import scan_labeled_csv
from featureloom.sources.tables import read_table, read_title_codes
from featureloom.workspace import materialize

SURVIVORS = "n_survived"


def _read_passenger_tables(spark: SparkSession, sf_dir: str) -> Mapping[str, DataFrame]:
    return {
        "n_labeled": read_table(spark, sf_dir, "labeled_passengers"),
        "n_unlabeled": read_table(spark, sf_dir, "unlabeled_passengers"),
    }


def _fill_with_mean(rows: DataFrame, col_name: str) -> DataFrame:
    """Impute missing values in a column with its mean.

    Unlike model fitting, this does not fail if there are no valid values; the result is null.
    """
    mean = rows.agg(mean_of_valid(col_name)).first()[0]
    return rows.withColumn(col_name, coalesce(valid_or_null(col_name), lit(mean)))


def _read_paid_fares(spark: SparkSession, sf_dir: str) -> DataFrame:
    passengers = read_table(spark, sf_dir, "labeled_passengers")
    paid_fares = passengers.filter(
        (finite_or_null("fare") > 0) & col("pclass").isNotNull()
    )
    return paid_fares.withColumn("log_fare", log10("fare"))


def _aggregate_profile_counts(passengers: DataFrame) -> DataFrame:
    """Count passengers and survivors per combination of profiled values in a single scan.

    The mean fare is derived from the same aggregates, so missing fares are bucketed afterwards.
    """
    fare = valid_or_null("fare")
    counts = passengers.groupBy(
        "pclass",
        "sex",
        impute_port().alias("embarked"),
        age_bucket("age").alias("age_bucket"),
        fare_bucket(fare).alias("fare_bucket"),
        fare.isNotNull().alias("has_fare"),
    ).agg(
        count("*").alias("n_rows"),
        F.sum(LABEL).alias(SURVIVORS),
        F.sum(fare).alias("paid"),
    )
    counts = materialize(counts, "profile-cells")
    mean_fare = (
        counts.filter("has_fare")
        .agg(round_mean(F.sum("paid") / F.sum("n_rows")))
        .first()[0]
    )
    imputed_bucket = when(col("has_fare"), col("fare_bucket")).otherwise(
        fare_bucket(lit(mean_fare))
    )
    return counts.withColumn("fare_bucket", imputed_bucket)


def survival_profile(passengers: DataFrame) -> DataFrame:
    """Compute passenger counts, survivor counts and survival rates by class, sex, port and bucket.

    Results are sorted by feature and category.
    """
    features = ["pclass", "sex", "embarked", "age_bucket", "fare_bucket"]
    count_cols = ["n_rows", SURVIVORS]
    rates = (
        unpivot_categories(
            _aggregate_profile_counts(filter_labeled_rows(passengers)),
            features,
            count_cols,
        )
        .groupBy("feature", "category")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .withColumn("rate", col(SURVIVORS) / col("n_rows"))
    )
    return (
        with_running_totals(rates, ["category"], by=["feature"])
        .select(
            *rates.columns,
            format_ratio(SURVIVORS, "n_rows").alias("rate_text"),
            col("place").cast("int"),
        )
        .orderBy("feature", "category")
    )


def survival_profile_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `survival_profile` on the labeled CSV files."""
    return survival_profile(scan_labeled_csv(spark, sf_dir))


def count_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count raw category values in both passenger tables to expose missing and unseen values."""
    features = ["sex", "pclass", "embarked", "sibsp", "parch"]
    return count_categories_by_table(_read_passenger_tables(spark, sf_dir), features)


def title_group_audit(
    spark: SparkSession, sf_dir: str, strict: bool = False
) -> DataFrame:
    """List observed titles with their group codes. Unmapped titles get 0, or fail if `strict`."""
    titles = {
        name: table.select(extract_title("full_name").alias("title"))
        for name, table in _read_passenger_tables(spark, sf_dir).items()
    }
    title_code = map_codes("category", read_title_codes(spark, sf_dir), strict)
    return count_categories_by_table(titles, ["title"]).select(
        col("category").alias("title"), title_code.alias("title_code"), *titles
    )


def mean_excluding_sentinel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean training age and fare, excluding the zero sentinel for missing values."""
    return means_excluding_sentinel(
        read_training_passengers(spark, sf_dir), ["age", "fare"]
    )


def label_rate_by_category(
    spark: SparkSession,
    sf_dir: str,
    features: Sequence[str] = ("sibsp", "parch", "ticket", "cabin"),
) -> DataFrame:
    """Compute the survival rate for every value of the given columns, regardless of cardinality."""
    return label_rates_by_category(
        read_training_passengers(spark, sf_dir), features, LABEL, SURVIVORS
    )


def label_rate_by_bucket(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the survival rate per age and fare bucket pair to show their interaction."""
    imputed = _fill_with_mean(read_training_passengers(spark, sf_dir), "fare")
    bucket_cols = [
        age_bucket("age").alias("age_bucket"),
        fare_bucket("fare").alias("fare_bucket"),
    ]
    return label_rates(imputed, bucket_cols, LABEL, SURVIVORS)


def survivors_by_title(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count survivors per title, including titles with zero survivors."""
    title = extract_title("full_name").alias("title")
    rates = label_rates(
        read_training_passengers(spark, sf_dir), [title], LABEL, SURVIVORS
    )
    return rates.select("title", SURVIVORS)


def survival_by_port(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the survival rate per imputed port, with a formatted rate for reporting."""
    port = impute_port().alias("embarked")
    rates = label_rates(
        read_training_passengers(spark, sf_dir), [port], LABEL, SURVIVORS
    )
    return rates.withColumn("rate_text", format_ratio(SURVIVORS, "n_rows"))


def tickets_in_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the survival rate per ticket (travel group), sorted and numbered by ticket."""
    ticket = to_category_string("ticket").alias("ticket")
    rates = label_rates(
        read_training_passengers(spark, sf_dir), [ticket], LABEL, SURVIVORS
    )
    return with_running_totals(rates, ["ticket"]).orderBy("place")


def age_policy_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare survival by age bucket when missing ages are zero-filled, mean-imputed or dropped."""
    train_df = read_training_passengers(spark, sf_dir).withColumn(
        "drop", valid_or_null("age")
    )
    ages_by_policy = _fill_with_mean(train_df, "age").select(
        LABEL, zeroifnull("drop").alias("zero"), zeroifnull("age").alias("mean"), "drop"
    )
    ages = ages_by_policy.unpivot(LABEL, None, "policy", "age").dropna()
    return label_rates(
        ages, ["policy", age_bucket("age").alias("age_bucket")], LABEL, SURVIVORS
    )


def fare_histogram(spark: SparkSession, sf_dir: str, n_bins: int = 50) -> DataFrame:
    """Compute density histograms of the imputed fare on linear and log10 scales."""
    imputed = _fill_with_mean(read_training_passengers(spark, sf_dir), "fare")
    return compute_histograms(
        imputed, {"linear": col("fare"), "log10": log10("fare")}, n_bins
    )


def age_histogram(spark: SparkSession, sf_dir: str, n_bins: int = 50) -> DataFrame:
    """Compute a density histogram of non-missing ages to help identify outliers."""
    return compute_histograms(
        read_training_passengers(spark, sf_dir), {"years": valid_or_null("age")}, n_bins
    )


def fare_class_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate fare with passenger class using Pearson (raw and log fare) and Spearman."""
    paid_fares = _read_paid_fares(spark, sf_dir)
    pearson_df = paid_fares.agg(
        count("*").alias("n_rows"),
        pearson("fare", "pclass").alias("pearson"),
        pearson("log_fare", "pclass").alias("pearson_log"),
    ).unpivot("n_rows", None, "method", "correlation")
    spearman_df = spearman(paid_fares, "fare", "pclass").withColumn(
        "method", lit("spearman")
    )
    return pearson_df.unionByName(spearman_df).select("method", "n_rows", "correlation")


def fare_class_pca(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply PCA to log fare and class so the first component can replace both features."""
    projected = with_principal_components(
        _read_paid_fares(spark, sf_dir), ["log_fare", "pclass"]
    )
    return projected.select("passenger_id", "pc1", "pc2")


def binary_auc(
    spark: SparkSession, sf_dir: str, scores: Sequence[str] = ("fare", "age", "pclass")
) -> DataFrame:
    """Compute the exact ROC AUC of each given raw column as a survival score."""
    unpivoted = read_training_passengers(spark, sf_dir).unpivot(
        LABEL, list(scores), "score_name", "score"
    )
    counts = count_labels_by_score(
        unpivoted.filter(finite_or_null("score").isNotNull()),
        "score",
        LABEL,
        ["score_name"],
    )
    auc_df = compute_roc_auc(counts, ["score_name"]).drop("n_scored")
    return fill_missing_keys(auc_df, "score_name", scores, CLASS_COUNT_COLUMNS)


def roc_curve(spark: SparkSession, sf_dir: str, score: str = "fare") -> DataFrame:
    """Compute the full ROC curve of a score column for threshold selection."""
    scored = read_training_passengers(spark, sf_dir).filter(
        finite_or_null(score).isNotNull()
    )
    return compute_roc_curve(count_labels_by_score(scored, score, LABEL))
