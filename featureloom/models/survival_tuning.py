"""Cross-validation and hyperparameter tuning for survival models."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from featureloom.models.fold_study import ALL_ROWS, FitRequest, FoldStudy, TrialFit
from featureloom.models.passenger_features import MISSING_AGE_POLICIES, FEATURES
from featureloom.models.survival import DECISION_THRESHOLD
from featureloom.models.trees import FOREST, TreeSettings
from featureloom.operators.metrics import (
    CLASS_COUNT_COLUMNS,
    merge_score_counts,
    compute_roc_auc,
)
from featureloom.operators.sizing import create_literal_df, map_concurrently, union_all
from featureloom.workspace import checkpoint, materialize

FEATURE_COUNTS = (2, 3, 4)
DEPTHS = (3, 5, 7, 10)
FOREST_SIZES = (5, 10, 15, 20)
# Mean AUCs that are equal to this many decimal places are treated as tied.
TIE_DECIMAL_PLACES = 12


class Candidate(NamedTuple):
    """A hyperparameter combination: the number of selected features and the tree settings."""

    k: int
    settings: TreeSettings


def candidate_grid(
    feature_counts: Sequence[int] = FEATURE_COUNTS,
    depths: Sequence[int] = (),
    forest_sizes: Sequence[int] = (),
    settings: TreeSettings = TreeSettings(),
) -> list[Candidate]:
    """Build the parameter grid, simplest first. Empty depths or sizes fall back to `settings`."""
    axes = (
        feature_counts,
        depths or [settings.max_depth],
        forest_sizes or [settings.n_trees],
    )
    return [
        Candidate(k, replace(settings, max_depth=depth, n_trees=n_trees))
        for k, depth, n_trees in sorted(set(product(*axes)))
    ]


@dataclass(frozen=True)
class CrossValidation:
    """ROC AUC per candidate and fold, for the folds where it is defined."""

    study: FoldStudy
    areas: Mapping[Candidate, Mapping[int, float]]

    @classmethod
    def run(
        cls,
        study: FoldStudy,
        candidates: Sequence[Candidate],
        folds: Sequence[int] | None = None,
    ) -> "CrossValidation":
        """Fit each candidate with its own settings and evaluate it on each held-out fold."""
        if folds is None:
            folds = [fold for fold in study.folds if study.sizes(fold).has_roc_area]
        pairs = list(product(candidates, folds))
        aucs = {candidate: {} for candidate in candidates}
        if fits := study.fit_all(
            [FitRequest(fold, *candidate) for candidate, fold in pairs]
        ):
            counts_df = merge_score_counts(
                _score_validation_folds(study, fits), ["model"]
            )
            for row in compute_roc_auc(counts_df, ["model"]).collect():
                candidate, fold = pairs[row.model]
                aucs[candidate][fold] = row.auc
        return cls(study, aucs)

    def mean_area(self, candidate: Candidate) -> float | None:
        aucs = self.areas[candidate].values()
        return round(fmean(aucs), TIE_DECIMAL_PLACES) if aucs else None

    @property
    def best(self) -> Candidate:
        """The candidate with the highest mean AUC. Ties resolve to the first candidate."""
        return max(self.areas, key=lambda candidate: self.mean_area(candidate) or 0)

    def by_candidate(self) -> DataFrame:
        """Return one row per candidate with its number of evaluated folds and mean AUC."""
        rows = [
            (
                *_get_candidate_params(candidate),
                len(aucs),
                self.mean_area(candidate),
                candidate == self.best,
            )
            for candidate, aucs in self.areas.items()
        ]
        schema = "k int, max_depth int, n_trees int, n_folds int, mean_auc double, is_best boolean"
        return create_literal_df(self.study.spark, rows, schema)

    def by_fold(self) -> DataFrame:
        """Return one row of metrics per candidate and fold."""
        best = self.best
        fold_sizes = {fold: self.study.sizes(fold) for fold in self.study.folds}
        rows = [
            (
                *_get_candidate_params(candidate),
                fold,
                size.n_train,
                size.n_test,
                aucs.get(fold),
            )
            + (self.mean_area(candidate), candidate == best)
            for (candidate, aucs), (fold, size) in product(
                self.areas.items(), fold_sizes.items()
            )
        ]
        schema = (
            "k int, max_depth int, n_trees int, fold int, n_train long, n_test long, "
            "auc double, mean_auc double, is_best boolean"
        )
        return create_literal_df(self.study.spark, rows, schema)

    def refit(self) -> PipelineModel:
        """Refit the best candidate on all rows."""
        [fit] = self.study.fit_all([FitRequest(ALL_ROWS, *self.best)])
        return self.study.passenger_model(fit)


def _get_candidate_params(candidate: Candidate) -> tuple[int, int, int]:
    return candidate.k, candidate.settings.max_depth, candidate.settings.n_trees


class TuningResult(NamedTuple):
    """Cross-validation results and the best model refitted on all rows."""

    validation: CrossValidation
    model: PipelineModel


def tune_model(
    study: FoldStudy, candidates: Sequence[Candidate] = tuple(candidate_grid())
) -> TuningResult:
    """Select a candidate by mean ROC AUC and refit. By default, tune a forest's feature count."""
    validation = CrossValidation.run(study, candidates)
    return TuningResult(validation, validation.refit())


def compare_age_policies(
    study: FoldStudy, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return the ROC AUC per missing-age policy and fold for a model that uses all features.

    Ties resolve to the first policy. A fold has an AUC only if its validation and training sets
    each contain both classes.
    """
    candidate = Candidate(len(FEATURES), settings)
    rows = []
    mean_aucs = {}
    for policy in MISSING_AGE_POLICIES:
        policy_study = study.with_age_policy(policy)
        fold_sizes = {fold: policy_study.sizes(fold) for fold in policy_study.folds}
        folds = [
            fold
            for fold, size in fold_sizes.items()
            if size.has_roc_area and size.can_learn
        ]
        validation = CrossValidation.run(policy_study, [candidate], folds)
        aucs, mean_aucs[policy] = validation.areas[candidate], validation.mean_area(
            candidate
        )
        rows += [
            (
                policy,
                fold,
                size.n_train,
                size.n_test,
                size.fill_age,
                aucs.get(fold),
                mean_aucs[policy],
            )
            for fold, size in fold_sizes.items()
        ]
    best_policy = max(mean_aucs, key=lambda policy: mean_aucs[policy] or 0)
    schema = (
        "policy string, fold int, n_train long, n_test long, fill_age double, "
        "auc double, mean_auc double"
    )
    return create_literal_df(study.spark, rows, schema).withColumn(
        "is_best", col("policy") == best_policy
    )


def compare_classifiers(
    study: FoldStudy, classifier_settings: Sequence[TreeSettings]
) -> DataFrame:
    """Evaluate each classifier type on the pooled out-of-fold predictions for all training rows."""
    folds = [fold for fold in study.folds if study.sizes(fold).n_test > 0]
    if len(folds) < 2:
        raise ValueError(
            "Out-of-fold predictions need passengers in at least two folds"
        )
    requests = [
        FitRequest(fold, len(FEATURES), settings)
        for settings, fold in product(classifier_settings, folds)
    ]
    kind = get(lit([request.settings.kind for request in requests]), "model")
    scores_df = _score_validation_folds(study, study.fit_all(requests)).withColumn(
        "classifier", kind
    )
    counts_df = materialize(
        merge_score_counts(scores_df, ["classifier"]), "out-of-fold"
    )

    predicted_positive = (col("score") > DECISION_THRESHOLD).cast("int")
    confusion_df = counts_df.groupBy("classifier").agg(
        F.sum(predicted_positive * col("n_positive")).alias("true_positives"),
        F.sum(predicted_positive * col("n_negative")).alias("false_positives"),
    )
    return confusion_df.join(
        compute_roc_auc(counts_df, ["classifier"]), "classifier"
    ).selectExpr(
        "classifier",
        *CLASS_COUNT_COLUMNS,
        "true_positives",
        "false_positives",
        "(true_positives + n_negative - false_positives) / (n_positive + n_negative) AS accuracy",
        "auc",
    )


def _score_validation_folds(study: FoldStudy, fits: Sequence[TrialFit]) -> DataFrame:
    """Score each fit on its held-out fold, returning the `model` index, `score` and class counts.

    All forests are scored in one job. Decision trees share one job per trial and feature selection.
    """
    forests, tree_groups = {}, defaultdict(list)
    for index, fit in enumerate(fits):
        if fit.request.settings.kind == FOREST:
            forests[index] = fit
        else:
            tree_groups[fit.request.trial, fit.request.k].append(index)

    def score_tree_group(model_indexes: list[int]) -> DataFrame:
        first_fit = fits[model_indexes[0]]
        cells_df = first_fit.slicer.transform(first_fit.trial.test_cells).select(
            "selected", *CLASS_COUNT_COLUMNS
        )
        for index in model_indexes:
            cells_df = (
                fits[index]
                .trees.transform(cells_df)
                .withColumnRenamed("probability", f"p{index}")
            )
        stack_args = ", ".join(f"{index}, p{index}" for index in model_indexes)
        stack_expr = f"stack({len(model_indexes)}, {stack_args}) AS (model, score)"
        # Truncate the lineage, or every task of the union would have to load every model.
        return checkpoint(cells_df.selectExpr(stack_expr, *CLASS_COUNT_COLUMNS))

    score_dfs = map_concurrently(study.spark, score_tree_group, tree_groups.values())
    return union_all(
        [*score_dfs, study.score_forests(forests)] if forests else score_dfs
    )
