"""Tag statistics and text-based tag prediction for forum posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from featureloom.models.tag_classifier import TagClassifier
from featureloom.operators.sampling import is_held_out
from featureloom.operators.tags import (
    join_tags,
    distinct_post_tags,
    rank_tags,
    count_tag_pairs,
    explode_tag_lists,
    top_terms_by_chi_square,
)
from featureloom.operators.terms import count_posts, fit_idf, count_terms, weigh_terms
from featureloom.plans.posts.text import forum_posts
from featureloom.sources.tables import read_stop_words
from featureloom.workspace import materialize, scratch_path

TAGS_PER_POST = 3


def _load_term_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return count_terms(forum_posts(spark, sf_dir), read_stop_words(spark, sf_dir))


def explode_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each post record's tag list into one row per tag."""
    return explode_tag_lists(forum_posts(spark, sf_dir))


def join_tags_to_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join tags to posts on `post_id`, so all versions of a post share their tags."""
    posts_df = forum_posts(spark, sf_dir)
    return join_tags(posts_df, explode_tag_lists(posts_df)).select(
        "tag", "post_id", "title", "content_html"
    )


def tag_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank tags by post count, with their cumulative share of all tag assignments."""
    return rank_tags(forum_posts(spark, sf_dir))


def tag_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the posts in which each pair of tags co-occurs."""
    return count_tag_pairs(distinct_post_tags(forum_posts(spark, sf_dir)))


def tag_term_chi_square(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` terms for each tag by chi-square statistic."""
    return top_terms_by_chi_square(
        distinct_post_tags(forum_posts(spark, sf_dir)),
        _load_term_counts(spark, sf_dir),
        k,
    )


def tag_naive_bayes_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a naive Bayes tag classifier on term counts, save it and return its parameters."""
    tags_df = distinct_post_tags(forum_posts(spark, sf_dir))
    model_path = scratch_path(spark, "tag-model")
    return TagClassifier.fit(
        tags_df, _load_term_counts(spark, sf_dir), "tf", model_path
    ).parameters()


def suggest_missing_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest three tags for each untagged post, using a model trained on the tagged posts."""
    posts_df = forum_posts(spark, sf_dir)
    tags_df = distinct_post_tags(posts_df)
    term_counts_df = materialize(_load_term_counts(spark, sf_dir), "term-counts")
    model = TagClassifier.fit(
        tags_df, term_counts_df, "tf", scratch_path(spark, "tag-model")
    )
    untagged_df = (
        posts_df.select("post_id").distinct().join(tags_df, "post_id", "left_anti")
    )
    return model.top_tags(
        materialize(untagged_df, "untagged"), term_counts_df, "tf", TAGS_PER_POST
    )


def _predict_held_out(spark: SparkSession, sf_dir: str, tags: DataFrame) -> DataFrame:
    held_out = is_held_out("post_id")
    train_df = tags.filter(~held_out)
    test_df = tags.filter(held_out)
    term_counts_df = materialize(_load_term_counts(spark, sf_dir), "term-counts")
    idf = fit_idf(
        term_counts_df.join(train_df, "post_id", "left_semi"), count_posts(train_df)
    )
    model = TagClassifier.fit(
        train_df, term_counts_df, "tf", scratch_path(spark, "tag-model"), idf=idf
    )

    tfidf_df = weigh_terms(term_counts_df.filter(held_out), idf)
    predictions_df = model.top_tags(
        test_df.select("post_id").distinct(), tfidf_df, "tfidf", TAGS_PER_POST
    )
    evaluated_df = predictions_df.join(
        test_df.withColumn("is_correct", lit(True)), ["post_id", "tag"], "left"
    )
    return evaluated_df.select("post_id", "place", "tag", "is_correct").fillna(False)


def tag_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict three tags per held-out post from its TF-IDF weights and flag the correct ones."""
    return _predict_held_out(
        spark, sf_dir, distinct_post_tags(forum_posts(spark, sf_dir))
    )


def tag_prediction_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-tag precision, recall and F1 for `tag_prediction`."""
    tags_df = distinct_post_tags(forum_posts(spark, sf_dir))
    labels_df = tags_df.select("tag", is_held_out("post_id").alias("is_true"))
    predictions_df = _predict_held_out(spark, sf_dir, tags_df).select(
        "tag", "is_correct"
    )
    counts_df = (
        labels_df.unionByName(predictions_df, allowMissingColumns=True)
        .groupBy("tag")
        .agg(
            count_if("is_true").alias("n_true"),
            count("is_correct").alias("n_predicted"),
            count_if("is_correct").alias("n_correct"),
        )
    )
    return counts_df.selectExpr(
        "*",
        "try_divide(n_correct, n_predicted) AS tag_precision",
        "try_divide(n_correct, n_true) AS tag_recall",
        "try_divide(2 * n_correct, n_true + n_predicted) AS f1",
    )
