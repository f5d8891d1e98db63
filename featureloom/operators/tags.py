"""Tag training data, tag frequencies, co-occurrence counts and tag-term associations."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
)

from featureloom.functions.english import clean_english
from featureloom.functions.markup import blank_markup, html_text
from featureloom.functions.numeric import rounded_desc
from featureloom.functions.text import clean_text, split_tags
from featureloom.operators.ordering import with_running_totals, top_k
from featureloom.operators.sizing import find_hot_keys
from featureloom.operators.terms import count_posts
from featureloom.workspace import materialize

TRAINING_COLUMNS = ("tag", "post_id", "clean_title", "clean_content")
TRAINING_SCHEMA = "tag string, post_id bigint, clean_title string, clean_content string"
# Scores are rounded to this many decimal places for ranking, with ties broken by name.
SCORE_DECIMALS = 6
# Posts with more tags than this are salted. The salt count depends on output size and task count.
TAG_SKEW_THRESHOLD = 32
PAIRS_PER_SALT, SALTS_PER_TASK = 500, 16


def with_clean_text(
    posts: DataFrame, stop_words: Collection[str], thorough: bool = False
) -> DataFrame:
    """Replace the title and HTML content with `clean_title` and `clean_content`.

    If `thorough` is set, parse HTML as a browser would and use English tokenization rules.
    """
    clean, strip_html = (
        (clean_english, html_text) if thorough else (clean_text, blank_markup)
    )
    cleaned_cols = {
        "clean_title": clean("title", stop_words),
        "clean_content": clean(strip_html("content_html"), stop_words),
    }
    return posts.withColumns(cleaned_cols).drop("title", "content_html")


def build_training_rows(
    posts: DataFrame, stop_words: Collection[str], thorough: bool = False
) -> DataFrame:
    """Return one row of cleaned text per post and tag, without a shuffle (batch or streaming)."""
    cleaned = with_clean_text(posts, stop_words, thorough)
    return cleaned.withColumn("tag", explode(split_tags("tags"))).select(
        *TRAINING_COLUMNS
    )


def explode_tag_lists(posts: DataFrame) -> DataFrame:
    """Explode tag lists into (`post_id`, `tag`) rows, keeping duplicates."""
    return posts.select("post_id", explode(split_tags("tags")).alias("tag"))


def distinct_post_tags(posts: DataFrame) -> DataFrame:
    """Materialize each post's distinct tags across all of its rows."""
    return materialize(explode_tag_lists(posts).distinct(), "post-tags")


def count_posts_per_tag(tags: DataFrame) -> DataFrame:
    """Count posts (`n_posts`) per tag in the output of `distinct_post_tags`."""
    return tags.groupBy("tag").agg(count("*").alias("n_posts"))


def join_tags(df: DataFrame, tags: DataFrame) -> DataFrame:
    """Join `df` to `tags` on `post_id`, salting hot keys.

    Posts with many tags cause join fan-out. Spark detects skew from the join input and would leave
    all that output in one task, so these posts are salted. Identical rows are counted and their
    counts distributed across the salts, which is independent of row order and safe on task retry.
    """
    hot_keys = find_hot_keys(tags, "post_id", TAG_SKEW_THRESHOLD)
    if hot_keys is None:
        return df.join(tags, "post_id")
    unsalted_join = df.join(tags.join(hot_keys, "post_id", "left_anti"), "post_id")

    hot_rows = df.join(hot_keys, "post_id", "left_semi").groupBy(df.columns)
    hot_rows = materialize(hot_rows.agg(count("*").alias("_copies")), "crowded-rows")
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_salts = ceil(col("n_rows") / PAIRS_PER_SALT * col("count"))
    n_salts = least(target_salts, "n_rows", lit(SALTS_PER_TASK * n_partitions)).alias(
        "_salts"
    )
    row_counts = hot_rows.groupBy("post_id").agg(F.sum("_copies").alias("n_rows"))
    salts = materialize(
        row_counts.join(hot_keys, "post_id").select("post_id", n_salts), "salts"
    )

    def explode_range(stop: Column) -> Column:
        return explode(sequence(lit(0), stop - 1))

    join_keys = ["post_id", "_salt"]
    salted_rows = (
        hot_rows.join(salts, "post_id")
        .withColumn("_turn", explode_range(least("_copies", "_salts")))
        .withColumn("_salt", pmod(F.hash(*df.columns) + col("_turn"), "_salts"))
        .withColumn("_share", expr("(_copies + _turn) div least(_copies, _salts)"))
    )
    salted_tags = tags.join(salts, "post_id").withColumn(
        "_salt", explode_range(col("_salts"))
    )
    salted_join = salted_rows.repartition(n_partitions, *join_keys).join(
        salted_tags.drop("_salts").hint("merge"), join_keys
    )
    expanded = salted_join.withColumn("_copy", explode_range(col("_share")))
    return unsalted_join.unionByName(expanded.select(unsalted_join.columns))


def rank_tags(posts: DataFrame) -> DataFrame:
    """Rank tags by post count, with their share of posts and cumulative share of tag usage."""
    tag_counts = count_posts_per_tag(explode_tag_lists(posts).distinct())
    return with_running_totals(
        tag_counts, [desc("n_posts"), "tag"], ["n_posts"]
    ).select(
        "tag",
        "n_posts",
        (col("n_posts") / count_posts(posts)).alias("post_share"),
        "place",
        (col("running_n_posts") / col("total_n_posts")).alias("running_share"),
    )


def count_tag_pairs(tags: DataFrame) -> DataFrame:
    """Count posts with both tags (`n_both`) and each tag (`n_a`, `n_b`) per co-occurring pair.

    The result requires generating every pair within a post. Pairs come from a salted self-join
    rather than a collected list, and are partially aggregated before the shuffle.
    """
    tag_counts = materialize(count_posts_per_tag(tags), "tag-sizes")
    pairs = (
        join_tags(tags.toDF("post_id", "tag_a"), tags.toDF("post_id", "tag_b"))
        .filter(col("tag_a") < col("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(count("*").alias("n_both"))
    )
    return (
        pairs.join(tag_counts.toDF("tag_a", "n_a"), "tag_a")
        .join(tag_counts.toDF("tag_b", "n_b"), "tag_b")
        .select("tag_a", "tag_b", "n_both", "n_a", "n_b")
    )


def top_terms_by_chi_square(
    tags: DataFrame, term_counts: DataFrame, k: int
) -> DataFrame:
    """Return the k most over-represented terms per tag, ranked by a 2 x 2 chi-square test.

    Takes the outputs of `distinct_post_tags` and `count_terms`. Untagged posts are excluded from
    all counts.
    """
    terms = term_counts.join(tags, "post_id", "left_semi").select("post_id", "term")
    terms = materialize(terms, "tagged-terms")
    doc_freqs = materialize(
        terms.groupBy("term").agg(count("*").alias("n_term")), "term-sizes"
    )
    tag_counts = materialize(
        count_posts_per_tag(tags).toDF("tag", "n_tag"), "tag-sizes"
    )
    pairs = (
        join_tags(terms, tags).groupBy("tag", "term").agg(count("*").alias("n_both"))
    )

    n = count_posts(tags)
    n_tag = col("n_tag")
    n_term = col("n_term")
    # Compute ad - bc of the contingency table. The products overflow a long at three billion posts.
    exact_type = "long" if n**2 < 2**63 else "decimal(19)"
    determinant = col("n_both").cast(exact_type) * n - n_tag.cast(exact_type) * n_term
    marginal_product = n_tag.cast("double") * (n - n_tag) * n_term * (n - n_term)
    scored = (
        pairs.join(doc_freqs, "term")
        .join(tag_counts, "tag")
        .filter(determinant > 0)
        .withColumn("statistic", n * F.pow(determinant, 2) / marginal_product)
    )
    top_terms = top_k(
        scored, ["tag"], [rounded_desc("statistic", SCORE_DECIMALS), "term"], k
    )
    return top_terms.select("tag", "place", "term", "n_both", "statistic")
