"""Cross-validation statistics and models computed from a single scan of the passengers.

All six features are categorical, so passengers are aggregated into cells: one row per combination
of values, with survivor and death counts. Each fold's means, category indexes, chi-square ranking
and forests are computed from the cells. To fit a single tree, the cells are exploded back into
rows and distributed across partitions.

A trial is one train/test split. Trial f holds out fold f, and trial `ALL_ROWS` holds out nothing.
"""

from collections.abc import Mapping, Sequence
from copy import copy
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from featureloom.functions import collection_literal
from featureloom.functions.numeric import valid_or_null, round_mean
from featureloom.models.cell_forests import ForestModel, fit_forests, score_cells
from featureloom.models.passenger_features import (
    FEATURES,
    INDEXED,
    LABEL,
    FeatureSettings,
    PassengerCategories,
    PassengerPreparation,
    age_bucket,
    fare_bucket,
    feature_assembler,
    filter_labeled_rows,
    with_fixed_features,
)
from featureloom.models.stages import CategoryIndexModel, collect_top_categories
from featureloom.models.trees import DEFAULT_BINS, FOREST, TreeModel, TreeSettings
from featureloom.operators.chi_square import chi_square_statistics, rank_tests
from featureloom.operators.metrics import CLASS_COUNT_COLUMNS
from featureloom.operators.profile import unpivot_categories
from featureloom.operators.sampling import assign_fold
from featureloom.operators.sizing import (
    get_training_partition_count,
    create_literal_df,
    map_concurrently,
    get_partition_count,
    union_all,
)
from featureloom.workspace import checkpoint, materialize

N_FOLDS = 10
ALL_ROWS = -1
CELLS_PER_PARTITION = 500_000
# Forests score held-out cells in blocks: the approximate maximum block size, and blocks per task.
CELLS_PER_BLOCK, BLOCKS_PER_TASK = 50_000, 20

_CATEGORY_COLUMNS = (*INDEXED, "title_code", "age_bucket", "fare_bucket")
_ORDERED_FEATURES = ("title_code",)


class FitRequest(NamedTuple):
    """A request to fit a tree model on a trial's top k features."""

    trial: int
    k: int
    settings: TreeSettings


class TrialStats(NamedTuple):
    """Row counts and imputation values for a trial."""

    n_train: int = 0
    n_train_positive: int = 0
    n_test: int = 0
    n_test_positive: int = 0
    mean_fare: float | None = None
    fill_age: float = 0.0
    n_cells: int = 0

    @property
    def has_roc_area(self) -> bool:
        """Whether ROC AUC is defined: there is training data and the test fold has both classes."""
        return self.n_train > 0 and 0 < self.n_test_positive < self.n_test

    @property
    def can_learn(self) -> bool:
        """Whether the training set contains both classes."""
        return 0 < self.n_train_positive < self.n_train


@dataclass(frozen=True)
class Trial:
    """One train/test split with its statistics, fitted encoder and encoded cells."""

    sizes: TrialStats
    encoder: list[Transformer]
    max_bins: int
    cells: DataFrame

    @property
    def training_cells(self) -> DataFrame:
        return self.cells.filter("NOT held_out")

    @property
    def test_cells(self) -> DataFrame:
        return self.cells.filter("held_out")

    @cached_property
    def shares(self) -> DataFrame:
        """The training cells split across partitions, checkpointed once for reuse by all fits."""
        salted_df = distribute_cells(
            self.training_cells,
            FEATURES,
            get_training_partition_count(self.sizes.n_train),
        )
        return checkpoint(salted_df.select("features", "label", "n_rows"))

    def examples(self, slicer: VectorSlicer) -> DataFrame:
        """Explode the cells into one example per training row, as MLlib estimators expect."""
        # MLlib requires at least as many examples as bins, so pad with zero-weight rows.
        pad_factor = get_partition_count(self.max_bins, self.sizes.n_train)
        exploded_df = slicer.transform(self.shares).selectExpr(
            "selected",
            "label",
            "n_rows",
            f"explode(sequence(1, n_rows * {pad_factor})) AS row",
        )
        return exploded_df.selectExpr(
            "selected", "label", "double(row <= n_rows) AS weight"
        )


@dataclass(frozen=True)
class TrialFit:
    """A fitted tree model and its feature selection."""

    request: FitRequest
    trial: Trial
    slicer: VectorSlicer
    trees: TreeModel | ForestModel


def distribute_cells(
    cells: DataFrame, key: Sequence[str], n_partitions: int
) -> DataFrame:
    """Split the row count of each cell and `label` evenly across partitions, as `n_rows`.

    Salting prevents skew when one cell holds most of the rows. The partitioning and sort order
    depend only on the cells.
    """
    key = [*key, "label"]
    return (
        cells.selectExpr("*", "stack(2, 1D, n_positive, 0D, n_negative) AS (label, n)")
        .filter("n > 0")
        .selectExpr("*", f"explode(sequence(0, least(n, {n_partitions}) - 1)) AS turn")
        .selectExpr("*", f"(n + turn) div least(n, {n_partitions}) AS n_rows")
        .repartitionById(
            n_partitions,
            pmod(F.hash(*key) + col("turn"), lit(n_partitions)).cast("int"),
        )
        .sortWithinPartitions(*key)
    )


class FoldStudy:
    """Cross-validation trials over labeled passengers. With no folds, only `ALL_ROWS` exists."""

    def __init__(
        self,
        passengers: DataFrame,
        title_codes: Mapping[str, int],
        n_folds: int = 0,
        settings: FeatureSettings = FeatureSettings(),
    ):
        self.spark = passengers.sparkSession
        self.title_codes = dict(title_codes)
        self.folds = range(n_folds)
        self.settings = settings
        self._fold_cells = materialize(
            self._collapse(filter_labeled_rows(passengers)), "passenger-cells"
        )

    def with_age_policy(self, policy: str) -> "FoldStudy":
        """Return a copy with a different age policy, without rescanning the passengers."""
        study = copy(self)
        study.settings = replace(self.settings, age_policy=policy)
        for name, member in vars(FoldStudy).items():
            if isinstance(member, cached_property):
                vars(study).pop(name, None)
        return study

    def _collapse(self, passengers: DataFrame) -> DataFrame:
        """Count passengers per fold and cell. Missing ages and fares are imputed later, per trial."""
        fare = valid_or_null("fare")
        age = valid_or_null("age")
        return (
            with_fixed_features(passengers, self.title_codes, self.settings)
            .withColumn("fare_bucket", fare_bucket(fare, self.settings.log_fare_splits))
            .groupBy(
                assign_fold("passenger_id", len(self.folds) or 1).alias("fold"),
                fare.isNotNull().alias("has_fare"),
                age.isNotNull().alias("has_age"),
                *_CATEGORY_COLUMNS,
            )
            .agg(
                count_if(col(LABEL) == 1).alias("n_positive"),
                count_if(col(LABEL) == 0).alias("n_negative"),
                F.sum(fare).alias("fare_sum"),
                F.sum(age).alias("age_sum"),
            )
        )

    @cached_property
    def _cells_by_trial(self) -> DataFrame:
        trial_expr = f"explode(sequence({ALL_ROWS}, {len(self.folds) - 1})) AS trial"
        cells = self._fold_cells.selectExpr("*", trial_expr).selectExpr(
            "*", "trial = fold AS held_out"
        )
        return (
            cells.filter("has_age OR held_out")
            if self.settings.age_policy == "drop"
            else cells
        )

    @cached_property
    def summary(self) -> DataFrame:
        """The `TrialStats` fields for each non-empty `trial`."""

        def sum_if(expr: str, condition: str) -> Column:
            return F.expr(f"zeroifnull(sum({expr}) FILTER (WHERE {condition}))")

        def get_train_mean(name: str) -> Column:
            n_valid = sum_if(count_expr, f"has_{name} AND NOT held_out")
            return round_mean(
                try_divide(sum_if(f"{name}_sum", "NOT held_out"), n_valid)
            )

        count_expr = "n_positive + n_negative"
        fill_age = (
            lit(0.0)
            if self.settings.age_policy == "zero"
            else zeroifnull(get_train_mean("age"))
        )
        return self._cells_by_trial.groupBy("trial").agg(
            sum_if(count_expr, "NOT held_out").alias("n_train"),
            sum_if("n_positive", "NOT held_out").alias("n_train_positive"),
            sum_if(count_expr, "held_out").alias("n_test"),
            sum_if("n_positive", "held_out").alias("n_test_positive"),
            get_train_mean("fare").alias("mean_fare"),
            fill_age.alias("fill_age"),
            count("*").alias("n_cells"),
        )

    @cached_property
    def _sizes(self) -> dict[int, TrialStats]:
        return {
            trial_id: TrialStats(*stats) for trial_id, *stats in self.summary.collect()
        }

    def sizes(self, trial_id: int) -> TrialStats:
        """Return a trial's row counts and imputation values."""
        return self._sizes.get(trial_id, TrialStats())

    @cached_property
    def _cells(self) -> DataFrame:
        """Each trial's cells, imputed with that trial's fill values, in a deterministic order."""

        def lookup_trial_stat(field: str) -> Column:
            values = {
                trial_id: getattr(stats, field)
                for trial_id, stats in self._sizes.items()
            }
            return collection_literal(values, "map<string, double>")[
                col("trial").cast("string")
            ]

        fill_buckets = {
            "fare": fare_bucket("mean_fare", self.settings.log_fare_splits),
            "age": age_bucket("fill_age", self.settings.age_splits),
        }
        bucket_cols = {
            f"{name}_bucket": when(col(f"has_{name}"), col(f"{name}_bucket")).otherwise(
                fill
            )
            for name, fill in fill_buckets.items()
        }
        fill_cols = {
            field: lookup_trial_stat(field) for field in ("mean_fare", "fill_age")
        }
        n_cells = sum(stats.n_cells for stats in self._sizes.values())
        group_cols = ["trial", "held_out", *_CATEGORY_COLUMNS]
        return checkpoint(
            PassengerCategories(settings=asdict(self.settings))
            .transform(
                self._cells_by_trial.withColumns(fill_cols).withColumns(bucket_cols)
            )
            .repartition(
                get_partition_count(n_cells, CELLS_PER_PARTITION), *_CATEGORY_COLUMNS
            )
            .groupBy(group_cols)
            .agg(*[F.sum(name).alias(name) for name in CLASS_COUNT_COLUMNS])
            .sortWithinPartitions(group_cols)
        )

    @cached_property
    def _category_counts(self) -> DataFrame:
        train_df = self._cells.filter("NOT held_out").withColumnsRenamed(INDEXED)
        return (
            unpivot_categories(train_df, FEATURES, ["trial", *CLASS_COUNT_COLUMNS])
            .groupBy("trial", "feature", "category")
            .agg(*[F.sum(name).alias(name) for name in CLASS_COUNT_COLUMNS])
        )

    @cached_property
    def feature_tests(self) -> DataFrame:
        """Chi-square `statistic`, `dof`, `p_value` and rank (`place`) per `trial` and `feature`."""
        tests = chi_square_statistics(
            self._category_counts, CLASS_COUNT_COLUMNS, ["trial", "feature"]
        )
        return rank_tests(tests, FEATURES, ["trial"])

    @cached_property
    def _places(self) -> dict[tuple[int, str], int]:
        return {
            (row.trial, row.feature): row.place for row in self.feature_tests.collect()
        }

    def top_features(self, trial_id: int, k: int) -> list[str]:
        """Return a trial's top k features, in feature vector order."""
        if k >= len(FEATURES):
            return list(FEATURES)
        return [name for name in FEATURES if self._places[trial_id, name] <= k]

    @cached_property
    def trials(self) -> dict[int, Trial]:
        """All trials by ID. Raises if every fare is missing, since models need a mean fare."""
        if self.sizes(ALL_ROWS).mean_fare is None:
            raise ValueError("The training rows have no known fare")
        counts = self._category_counts.withColumn(
            "n_rows", F.expr("n_positive + n_negative")
        )
        categories = collect_top_categories(counts, ["trial", "feature"])

        def build_trial(trial_id: int) -> Trial:
            vocabs = {
                name: categories.get((trial_id, INDEXED[name]), []) for name in INDEXED
            }
            encoder = [
                CategoryIndexModel(outputs=INDEXED, categories=vocabs),
                feature_assembler(),
            ]
            return Trial(
                sizes=self.sizes(trial_id),
                encoder=encoder,
                max_bins=max(
                    DEFAULT_BINS,
                    len(self.settings.age_splits) + 1,
                    len(self.settings.log_fare_splits) + 2,
                    *[len(vocab) + 1 for vocab in vocabs.values()],
                ),
                cells=PipelineModel(encoder).transform(
                    self._cells.filter(f"trial = {trial_id}")
                ),
            )

        return dict(
            zip(self._sizes, map_concurrently(self.spark, build_trial, self._sizes))
        )

    def fit_all(self, requests: Sequence[FitRequest]) -> list[TrialFit]:
        """Fit the requested models concurrently, each with its own settings."""
        if not requests:
            return []
        trials = self.trials
        slicers = {
            key: VectorSlicer(
                inputCol="features", outputCol="selected", names=self.top_features(*key)
            )
            for key in {request[:2] for request in requests}
        }
        forest_requests = [
            request for request in requests if request.settings.kind == FOREST
        ]
        tree_requests = [
            request for request in requests if request.settings.kind != FOREST
        ]
        models = self._fit_forests(forest_requests) | self._fit_single_trees(
            tree_requests, slicers
        )
        return [
            TrialFit(
                request, trials[request.trial], slicers[request[:2]], models[request]
            )
            for request in requests
        ]

    def _selection(self, request: FitRequest) -> tuple[int, tuple[int, ...]]:
        """Return a request's trial ID and the vector indices of its selected features."""
        return request.trial, tuple(
            map(FEATURES.index, self.top_features(*request[:2]))
        )

    def _points(self, requests: Sequence[FitRequest], held_out: bool) -> DataFrame:
        """Sum class counts per requested `trial`, feature subset (`slots`) and vector (`point`)."""
        selections = sorted(set(map(self._selection, requests)))
        features_expr = (
            f"CAST(array({', '.join(FEATURES)}) AS array<double>) AS features"
        )
        trials = [
            self.trials[trial_id]
            for trial_id in {request.trial for request in requests}
        ]
        cell_dfs = [
            trial.test_cells if held_out else trial.training_cells for trial in trials
        ]
        selections_df = create_literal_df(
            self.spark, selections, "trial int, slots array<int>"
        )
        return (
            union_all(
                df.selectExpr("trial", features_expr, *CLASS_COUNT_COLUMNS)
                for df in cell_dfs
            )
            .join(broadcast(selections_df), "trial")
            .withColumn("point", F.expr("transform(slots, slot -> features[slot])"))
            .groupBy("trial", "slots", "point")
            .agg(*[F.sum(name).alias(name) for name in CLASS_COUNT_COLUMNS])
        )

    def _fit_forests(
        self, requests: Sequence[FitRequest]
    ) -> dict[FitRequest, ForestModel]:
        """Fit all forests in shared Spark jobs, each on its trial's cells and selected features."""
        if not requests:
            return {}

        def build_config_row(model_id: int, request: FitRequest) -> tuple:
            (trial_id, feature_indices), settings = (
                self._selection(request),
                request.settings,
            )
            is_ordinal = [
                FEATURES[index] in _ORDERED_FEATURES for index in feature_indices
            ]
            hyperparams = settings.seed, settings.n_trees, settings.max_depth
            return model_id, trial_id, feature_indices, is_ordinal, *hyperparams

        configs = create_literal_df(
            self.spark,
            [
                build_config_row(model_id, request)
                for model_id, request in enumerate(requests)
            ],
            "model int, trial int, slots array<int>, ordered array<boolean>, "
            "seed long, n_trees int, max_depth int",
        )
        points = self._points(requests, held_out=False)
        cells = points.join(broadcast(configs), ["trial", "slots"])
        forests = fit_forests(cells.drop("trial", "slots"))
        if len(forests) < len(requests):
            raise ValueError("A forest needs at least one training row")
        return {
            request: ForestModel(
                trees=forests[model_id],
                maxDepth=request.settings.max_depth,
                featuresCol="selected",
            )
            for model_id, request in enumerate(requests)
        }

    def score_forests(self, fits: Mapping[int, TrialFit]) -> DataFrame:
        """Return the forest `score` and class counts of the held-out points for each `model` ID."""
        join_keys = ["trial", "slots"]
        n_cells = max(fit.trial.sizes.n_cells for fit in fits.values())
        n_blocks = get_partition_count(n_cells, CELLS_PER_BLOCK)
        blocks = (
            self._points([fit.request for fit in fits.values()], held_out=True)
            .groupBy(*join_keys, pmod(F.hash("point"), lit(n_blocks)).alias("block"))
            .agg(collect_list(struct("point", *CLASS_COUNT_COLUMNS)).alias("cells"))
        )

        def build_model_row(model_id: int, fit: TrialFit) -> tuple:
            forest_params = map(fit.trees.getOrDefault, ("trees", "maxDepth"))
            return model_id, *self._selection(fit.request), *forest_params

        forests = create_literal_df(
            self.spark,
            [build_model_row(model_id, fit) for model_id, fit in fits.items()],
            "model int, trial int, slots array<int>, trees string, max_depth int",
        )
        n_partitions = get_partition_count(len(fits) * n_blocks, BLOCKS_PER_TASK)
        return score_cells(
            blocks.join(forests, join_keys).repartition(n_partitions, "model", "block")
        )

    def _fit_single_trees(
        self,
        requests: Sequence[FitRequest],
        slicers: Mapping[tuple[int, int], VectorSlicer],
    ) -> dict[FitRequest, TreeModel]:
        # Checkpoint the shared training data first, so concurrent threads don't each compute it.
        trials = {request.trial: self.trials[request.trial] for request in requests}
        map_concurrently(self.spark, lambda trial: trial.shares, trials.values())

        def fit_tree(request: FitRequest) -> TreeModel:
            trial = trials[request.trial]
            estimator = request.settings.probability_estimator(
                trial.max_bins, featuresCol="selected", weightCol="weight"
            )
            return estimator.fit(trial.examples(slicers[request[:2]].copy()))

        return dict(zip(requests, map_concurrently(self.spark, fit_tree, requests)))

    def passenger_model(self, fit: TrialFit) -> PipelineModel:
        """Build a pipeline for raw passengers: preparation, encoding, feature selection and trees."""
        stats = fit.trial.sizes
        settings = asdict(self.settings)
        preparation = PassengerPreparation(
            titleCodes=self.title_codes,
            meanFare=stats.mean_fare,
            fillAge=stats.fill_age,
            settings=settings,
        )
        categories = PassengerCategories(settings=settings)
        return PipelineModel(
            [preparation, categories, *fit.trial.encoder, fit.slicer, fit.trees]
        )
