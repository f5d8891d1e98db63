"""Vocabulary statistics and TF-IDF term weights for forum posts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode

from featureloom.functions.numeric import NOISE_DECIMAL_PLACES, rounded_desc
from featureloom.operators.ordering import top_k
from featureloom.operators.stemming import with_stems
from featureloom.operators.terms import (
    count_posts,
    hashed_tfidf_vectors,
    tokenize_post,
    count_terms,
    tfidf,
    build_vocabulary,
)
from featureloom.plans.posts.text import forum_posts
from featureloom.sources.tables import read_stop_words


def term_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cleaned term's occurrence count, post count and inverse document frequency."""
    posts_df = forum_posts(spark, sf_dir)
    return build_vocabulary(
        count_terms(posts_df, read_stop_words(spark, sf_dir)), count_posts(posts_df)
    )


def post_tfidf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each post."""
    return tfidf(forum_posts(spark, sf_dir), read_stop_words(spark, sf_dir))


def hashed_tfidf(spark: SparkSession, sf_dir: str, n_slots: int = 2**18) -> DataFrame:
    """Hash each post's terms into a fixed-size sparse TF-IDF vector, with no stored vocabulary."""
    return hashed_tfidf_vectors(
        forum_posts(spark, sf_dir), read_stop_words(spark, sf_dir), n_slots
    )


def post_keywords(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Return each post's top `k` terms by TF-IDF as unsupervised tag suggestions."""
    order_by = [rounded_desc("tfidf", NOISE_DECIMAL_PLACES), "term"]
    keywords_df = top_k(post_tfidf(spark, sf_dir), ["post_id"], order_by, k)
    return keywords_df.select("post_id", "place", "term", "tfidf")


def stem_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cleaned term and its stem, with occurrence counts for both."""
    term = explode(tokenize_post(read_stop_words(spark, sf_dir))).alias("term")
    term_counts_df = (
        forum_posts(spark, sf_dir)
        .select(term)
        .groupBy("term")
        .agg(count("*").alias("n_uses"))
    )
    # Window partitions stay small: terms that share a stem differ only by a fixed set of suffixes.
    stem_count = F.sum("n_uses").over(Window.partitionBy("stem")).alias("n_stem_uses")
    return with_stems(term_counts_df, "term", "stem").select(
        "term", "stem", "n_uses", stem_count
    )
