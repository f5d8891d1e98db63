"""Jobs that run the corpus operators on warehouse tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, explode, length, lit, sequence, sha2, size

from featureloom.llm.compression_model import CompressionModel
from featureloom.llm.decontamination import find_contamination, flag_contamination
from featureloom.llm.mixing import round_robin_weights, plan_mix
from featureloom.llm.near_duplicates import find_near_duplicates, label_components
from featureloom.llm.nearest_neighbours import (
    build_index,
    nearest_neighbours,
    prepare_vectors,
)
from featureloom.llm.repeated_spans import remove_repeated_spans
from featureloom.llm.resharding import document_size, reshard
from featureloom.llm.site_templates import extract_main_text, find_templates
from featureloom.llm.steps import text_bytes
from featureloom.llm.token_files import read_token_files, write_token_files
from featureloom.llm.toxicity import fit_toxicity, toxicity_score
from featureloom.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from featureloom.workspace import scratch_path

SHARD_CAPACITIES = (1,) * 8
SOURCE_WEIGHTS = (3, 1, 2)
EPOCHS = 1.5
MAX_EPOCHS = 2
URL_RULES = (
    Rule("com", "/", ALLOW),
    Rule("example.com", "/en/", BLOCK),
    Rule("www.example.com", "/en/", ALLOW),
    Rule("net", "/es/", BLOCK),
    Rule("net", "/fr/", BLOCK),
)
QUERY_EVERY, N_NEIGHBOURS = 20, 20
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1


def read_corpus_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet corpus table: documents, labels, benchmark, pages or embeddings."""
    return spark.read.parquet(f"{sf_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be trained on."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def train_toxicity_model(
    spark: SparkSession, documents: DataFrame, sf_dir: str
) -> CompressionModel:
    """Train the toxicity model on labelled documents, excluding the holdout set."""
    return fit_toxicity(
        documents, read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write eight byte-balanced shards and return each document's assignment, verified from the files."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return reshard(documents, SHARD_CAPACITIES, scratch_path(spark, "shards")).select(
        "doc_id",
        document_size().alias("size"),
        crc32(text_bytes("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "moved",
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    matches = find_contamination(
        documents, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flag_contamination(documents, matches)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate spans of 100+ bytes and return per-document stats and the remaining text's hash."""
    return remove_repeated_spans(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, similarity 0.8)."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return label_components(documents, find_near_duplicates(documents, with_links=True))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a 1.5-epoch data mix."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    plan = plan_mix(documents, round_robin_weights(SOURCE_WEIGHTS), EPOCHS, MAX_EPOCHS)
    exploded = plan.withColumn("row", explode(sequence(lit(1), "n_rows")))
    sampled_size = (col("copies") * col("size")).alias("taken")
    return exploded.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    score = toxicity_score(train_toxicity_model(spark, documents, sf_dir), "text")
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to the character models."""
    return classify_urls(read_corpus_table(spark, sf_dir, "pages"), URL_RULES).drop(
        "url"
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding self-matches."""
    vectors = prepare_vectors(read_corpus_table(spark, sf_dir, "embeddings"))
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(build_index(vectors), queries, N_NEIGHBOURS)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    return extract_main_text(pages, find_templates(pages)).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_templates",
    )


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back and return a checksum per document.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    documents = read_corpus_table(spark, sf_dir, "documents")
    output_dir = scratch_path(spark, "tokens")
    write_token_files(documents, output_dir, tokenizer_path, END_ID, by_word=True)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
