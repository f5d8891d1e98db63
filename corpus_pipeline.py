"""From raw documents to balanced shards of a clean, weighted training mix.

Every stage processes the full text, treats null text as empty and a null id or source as a regular
value, passes extra columns through, and returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from featureloom.llm import jobs
from featureloom.llm.decontamination import drop_contaminated, find_contamination
from featureloom.llm.mixing import round_robin_weights, mix_sources
from featureloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from featureloom.llm.resharding import reshard
from featureloom.llm.steps import load_or_compute
from featureloom.llm.toxicity import drop_toxic
from featureloom.session import build_session
from featureloom.workspace import scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the warehouse's labels.

    Identical texts get the same prediction. If either class has no labelled documents, nothing
    is dropped.
    """
    return drop_toxic(docs, jobs.train_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Identical rows count as duplicates. Texts without words never match and are all kept.
    """
    return drop_near_duplicates(docs, find_near_duplicates(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a warehouse benchmark item; duplicates get the same result."""
    benchmark = jobs.read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_contamination(docs, benchmark))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match each source's target weight.

    Duplicate rows all count and are sampled equally often. A source without words is dropped.
    """
    return mix_sources(
        docs, round_robin_weights(jobs.SOURCE_WEIGHTS), jobs.EPOCHS, jobs.MAX_EPOCHS
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and `slot`, balancing shards by size in bytes.

    Each duplicate row gets its own slot. Columns named shard, slot or moved are replaced.
    """
    return reshard(docs, jobs.SHARD_CAPACITIES, scratch_path(spark, "shards"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to `documents`. Each result is written as Parquet and read by the next.

    Results are stored under `output`, which defaults to a new shared scratch directory. Pass the
    directory of an interrupted run over the same tables to resume after its completed stages.
    """
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    output = output or scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{output}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print the row count per shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--warehouse", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="gets a folder for each stage")
    args = parser.parse_args(argv)
    shards = run(build_session("corpus pipeline"), args.warehouse, args.output)
    shards.groupBy("shard").count().orderBy("shard").show(len(jobs.SHARD_CAPACITIES))


if __name__ == "__main__":
    main()
