"""Bag-of-words counts and TF-IDF weights for posts.

A post consists of all distinct rows with the same `post_id`, so every revision contributes to its
counts and exact duplicates are counted once.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    log,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from featureloom.functions.markup import blank_markup
from featureloom.functions.text import clean_tokens
from featureloom.operators.sizing import find_hot_keys, get_partition_count
from featureloom.workspace import materialize

POST_SKEW_THRESHOLD = 200
TEXT_BYTES_PER_TASK = 16 * 2**20


def tokenize_post(stop_words: Collection[str]) -> Column:
    """Return the cleaned tokens of a row's title and HTML content."""
    return clean_tokens(
        concat_ws(" ", "title", blank_markup("content_html")), stop_words
    )


def count_posts(posts: DataFrame) -> int:
    """Return the number of distinct posts."""
    return posts.select("post_id").distinct().count()


def count_terms(posts: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Compute the term frequency (`tf`) per `post_id` and `term`."""
    return _count_terms_per_post(posts, explode(tokenize_post(stop_words)), col("term"))


def _count_terms_per_post(
    posts: DataFrame, term_expr: Column, group_key: Column
) -> DataFrame:
    """Deduplicate rows and count their terms per `post_id` and `group_key`.

    A single shuffle on `post_id` serves both deduplication and aggregation. Only hot keys, which
    would overload one task, are shuffled on all columns and then again on the grouping key.

    Each task holds its rows and counts in memory, so the partition count scales with text size.
    """
    text_bytes = octet_length(concat_ws(" ", "title", "content_html"))
    [n_bytes] = posts.agg(zeroifnull(F.sum(text_bytes))).first()
    n_cores = posts.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(get_partition_count(n_bytes, TEXT_BYTES_PER_TASK), n_cores)

    def compute_tf(df: DataFrame) -> DataFrame:
        terms = df.distinct().select("post_id", term_expr.alias("term"))
        return terms.groupBy("post_id", group_key).agg(count("term").alias("tf"))

    hot_keys = find_hot_keys(posts, "post_id", POST_SKEW_THRESHOLD)
    if hot_keys is None:
        return compute_tf(posts.repartition(n_partitions, "post_id"))
    unskewed = posts.join(hot_keys, "post_id", "left_anti").repartition(
        n_partitions, "post_id"
    )
    return compute_tf(unskewed).unionByName(
        compute_tf(posts.join(hot_keys, "post_id", "left_semi"))
    )


def build_vocabulary(
    counts: DataFrame, n_posts: int, term_col: str = "term"
) -> DataFrame:
    """Aggregate `count_terms` output into `n_uses`, `n_posts` and smoothed `idf` per term."""
    vocab = counts.groupBy(term_col).agg(
        F.sum("tf").alias("n_uses"), count("*").alias("n_posts")
    )
    return vocab.withColumn("idf", log((n_posts + 1) / (col("n_posts") + 1)))


def fit_idf(counts: DataFrame, n_posts: int, term_col: str = "term") -> DataFrame:
    """Compute each term's `idf`, materialized so frequent terms cannot skew downstream joins."""
    return materialize(
        build_vocabulary(counts, n_posts, term_col).select(term_col, "idf"), "idf"
    )


def weigh_terms(counts: DataFrame, idf: DataFrame, term_col: str = "term") -> DataFrame:
    """Add `tfidf` to the term counts, dropping terms that are missing from `idf`."""
    return counts.join(idf, term_col).select(*counts.columns, expr("tf * idf AS tfidf"))


def tfidf(posts: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Compute `tf` and `tfidf` per `post_id` and `term`, cleaning the text only once."""
    counts = materialize(count_terms(posts, stop_words), "term-counts")
    return weigh_terms(counts, fit_idf(counts, count_posts(posts)))


def hashed_tfidf_vectors(
    posts: DataFrame, stop_words: Collection[str], n_slots: int
) -> DataFrame:
    """Build a sparse vector per post: `n_tokens` and parallel `slots`, `counts` and `weights`.

    Feature hashing bounds the size of both the IDF table and each post's arrays by `n_slots`.
    """
    slot = when(col("term").isNotNull(), pmod(xxhash64("term"), n_slots).cast("int"))
    # A post without tokens is preserved as one row with a null slot.
    term_expr = explode_outer(tokenize_post(stop_words))
    counts = materialize(
        _count_terms_per_post(posts, term_expr, slot.alias("slot")), "slot-counts"
    )
    idf = fit_idf(counts, count_posts(posts), "slot")

    entry = when(col("tf") > 0, struct("slot", "tf", expr("tf * idf AS weight")))
    vectors = (
        counts.join(idf, "slot", "left")
        .groupBy("post_id")
        .agg(
            F.sum("tf").alias("n_tokens"),
            sort_array(collect_list(entry)).alias("entries"),
        )
    )
    return vectors.selectExpr(
        "post_id",
        "n_tokens",
        "entries.slot AS slots",
        "entries.tf AS counts",
        "entries.weight AS weights",
    )
