"""The file-to-file jobs on the command line: `python -m featureloom --help`."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from featureloom.functions.text import english_stop_words
from featureloom.models.fold_study import N_FOLDS
from featureloom.models.passenger_features import MISSING_AGE_POLICIES, FeatureSettings
from featureloom.models.survival_tuning import FEATURE_COUNTS, candidate_grid
from featureloom.models.trees import FOREST, SINGLE_TREE, TreeSettings
from featureloom.plans.clicks.log_files import ingest_click_log, read_ingested_log
from featureloom.plans.clicks.modelling import train_click_model
from featureloom.plans.passengers.classification import (
    classify_passenger_files,
    predict_with_saved_model,
)
from featureloom.plans.passengers.profiles import survival_profile
from featureloom.plans.posts.exports import build_training_table
from featureloom.session import build_session
from featureloom.sources.click_log import CATEGORICAL_FEATURES
from featureloom.sources.passengers import (
    LABELED_SCHEMA,
    UNLABELED_SCHEMA,
    read_passengers,
)
from featureloom.sources.tables import collect_word_list
from featureloom.streaming import clicks, passengers, posts
from featureloom.streaming.feed import Feed
from featureloom.workspace import temporary_tables

STREAM_PATHS = ("landing", "checkpoint", "output")


def classify_passengers(spark: SparkSession, args: Namespace) -> None:
    """Tune a survival model on labeled CSV files and predict the unlabeled ones."""
    trees = TreeSettings(args.classifier)
    classify_passenger_files(
        spark,
        args.labeled,
        args.unlabeled,
        args.output,
        n_folds=args.folds,
        candidates=candidate_grid(
            args.feature_counts, args.depths, args.forest_sizes, trees
        ),
        features=FeatureSettings(
            args.age_policy, args.age_splits, args.log_fare_splits, args.default_port
        ),
        model_path=args.save_model,
    )


def predict_passengers(spark: SparkSession, args: Namespace) -> None:
    """Predict survival for unlabeled CSV files with a saved model."""
    unlabeled = read_passengers(spark, args.unlabeled, UNLABELED_SCHEMA)
    predict_with_saved_model(args.model, unlabeled, args.output)


def profile_passengers(spark: SparkSession, args: Namespace) -> None:
    """Report survival rates by class, sex, port, age and fare, as CSV."""
    report = survival_profile(read_passengers(spark, args.labeled, LABELED_SCHEMA))
    untrimmed = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    report.write.csv(args.output, header=True, escape='"', **untrimmed)


def prepare_tags(spark: SparkSession, args: Namespace) -> None:
    """Turn forum exports into one row of clean text per post and tag."""
    build_training_table(
        spark, args.exports, args.output, _load_stop_words(spark, args), args.thorough
    )


def ingest_clicks(spark: SparkSession, args: Namespace) -> None:
    """Load ad log files into a typed table and a quarantine."""
    ingest_click_log(spark, args.log, args.output, positioned=not args.plain)


def train_clicks(spark: SparkSession, args: Namespace) -> None:
    """Fit, save and evaluate the logistic click model on an ingested log."""
    train_click_model(read_ingested_log(spark, args.table), args.model)


def follow_passengers(spark: SparkSession, args: Namespace) -> None:
    """Score unlabeled passenger files as they arrive."""
    passengers.start_scoring(
        spark, _build_feed(args), args.model, args.output
    ).awaitTermination()


def follow_exports(spark: SparkSession, args: Namespace) -> None:
    """Extend a tag training table as forum exports arrive."""
    stop_words = _load_stop_words(spark, args)
    posts.start_training_table(
        spark, _build_feed(args), stop_words, args.output
    ).awaitTermination()


def merge_exports(spark: SparkSession, args: Namespace) -> None:
    """Keep a tag training table at the newest version of each post as exports arrive."""
    table = posts.TagTable(spark, args.output, _load_stop_words(spark, args))
    if args.start_from:
        table.start_from(spark.read.parquet(args.start_from))
    table.follow(_build_feed(args)).awaitTermination()


def follow_clicks(spark: SparkSession, args: Namespace) -> None:
    """Load positioned ad log files as they arrive."""
    clicks.start_ingest(spark, _build_feed(args), args.output).awaitTermination()


def follow_click_scores(spark: SparkSession, args: Namespace) -> None:
    """Score positioned ad log files with a saved click model as they arrive."""
    clicks.start_scoring(
        spark, _build_feed(args), args.model, args.output
    ).awaitTermination()


def follow_click_rates(spark: SparkSession, args: Namespace) -> None:
    """Keep click rates per hour or per category as positioned ad log files arrive."""
    if args.by == "hour":
        stream = clicks.start_hourly_rates(spark, _build_feed(args), args.output)
    else:
        stream = clicks.start_category_rates(
            spark, _build_feed(args), args.output, args.by
        )
    stream.awaitTermination()


def _load_stop_words(spark: SparkSession, args: Namespace) -> list[str]:
    return (
        collect_word_list(spark.read.text(args.stop_words))
        if args.stop_words
        else english_stop_words()
    )


def _build_feed(args: Namespace) -> Feed:
    return Feed(args.landing, args.checkpoint, interval=args.interval)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, named and described like its function."""
    parser = argparse.ArgumentParser(prog="featureloom")
    commands = parser.add_subparsers(required=True, metavar="job")

    def add(job: Callable, *paths: str) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for path in paths:
            command.add_argument(f"--{path}", required=True, metavar="PATH")
        if "landing" in paths:
            command.add_argument(
                "--interval", help="keep running at this pace, such as '1 minute'"
            )
        return command

    classify = add(classify_passengers, "labeled", "unlabeled", "output")
    classify.add_argument("--folds", type=int, default=N_FOLDS)
    classify.add_argument("--save-model", metavar="PATH")
    classify.add_argument("--classifier", choices=[FOREST, SINGLE_TREE], default=FOREST)
    for axis, default in [
        ("feature-counts", FEATURE_COUNTS),
        ("depths", ()),
        ("forest-sizes", ()),
    ]:
        classify.add_argument(
            f"--{axis}", type=int, nargs="+", default=default, metavar="N"
        )
    classify.add_argument("--age-policy", choices=MISSING_AGE_POLICIES)
    classify.add_argument("--age-splits", type=float, nargs="+", metavar="YEARS")
    classify.add_argument("--log-fare-splits", type=float, nargs="+", metavar="LOG10")
    classify.add_argument("--default-port")
    classify.set_defaults(**vars(FeatureSettings()))
    add(predict_passengers, "model", "unlabeled", "output")
    add(profile_passengers, "labeled", "output")
    add(follow_passengers, "model", *STREAM_PATHS)
    prepare = add(prepare_tags, "exports", "output")
    prepare.add_argument(
        "--thorough", action="store_true", help="parse HTML and English fully"
    )
    follow = add(follow_exports, *STREAM_PATHS)
    merge = add(merge_exports, *STREAM_PATHS)
    merge.add_argument(
        "--start-from", metavar="PATH", help="a Parquet table of loaded posts"
    )
    for command in (prepare, follow, merge):
        command.add_argument("--stop-words", metavar="PATH", help="one word per line")
    ingest = add(ingest_clicks, "log", "output")
    ingest.add_argument(
        "--plain", action="store_true", help="lines have no position and time"
    )
    add(train_clicks, "table", "model")
    add(follow_clicks, *STREAM_PATHS)
    add(follow_click_scores, "model", *STREAM_PATHS)
    rates = add(follow_click_rates, *STREAM_PATHS)
    rates.add_argument("--by", choices=["hour", *CATEGORICAL_FEATURES], default="hour")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("featureloom").setLevel(logging.INFO)
    spark = build_session(f"featureloom {args.job.__name__}")
    with temporary_tables(spark):
        args.job(spark, args)
