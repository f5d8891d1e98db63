"""Test physical plan properties that matter at scale but do not show in results on small data."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from featureloom.operators.tags import build_training_rows
from featureloom.operators.terms import fit_idf, count_terms, weigh_terms
from featureloom.plans.clicks import log_files, modelling
from featureloom.plans.clicks import profiles as click_profiles
from featureloom.plans.passengers import features, files, profiles
from featureloom.plans.posts import exports, terms, text
from featureloom.workspace import materialize
from tests.support import get_executed_plan


def tag_rows_of_loaded_posts(spark, warehouse):
    return build_training_rows(text.forum_posts(spark, warehouse), ["the"])


@pytest.mark.parametrize(
    "job",
    [
        files.scan_labeled_csv,
        features.prepare_training_features,
        features.impute_mean,
        exports.scan_multiline_csv,
        exports.scan_delimited_records,
        text.clean_text,
        text.parse_html_text,
        text.tokenize_english_grammar,
        log_files.scan_click_log,
        tag_rows_of_loaded_posts,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, small_warehouse, job):
    plan = get_executed_plan(job(spark, small_warehouse))
    assert not re.search("Exchange|EvalPython|InPandas|InArrow", plan)


@pytest.mark.parametrize(
    ("job", "parser"),
    [
        (files.scan_labeled_csv, "from_csv("),
        (exports.scan_multiline_csv, "from_csv("),
        (log_files.scan_click_log, "split("),
    ],
)
def test_each_record_is_parsed_once(spark, small_warehouse, job, parser):
    assert get_executed_plan(job(spark, small_warehouse)).count(parser) == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_warehouse):
    plan = get_executed_plan(
        profiles.label_rate_by_category(spark, small_warehouse, ["ticket"])
    )
    assert "PushedFilters: [In(survived, [0,1])]" in plan
    assert "ReadSchema: struct<survived:int,ticket:string>" in plan


@pytest.mark.parametrize(
    "job",
    [
        click_profiles.click_rate_by_category,
        click_profiles.click_rate_by_bucket,
        click_profiles.click_feature_summary,
        click_profiles.click_distinct_approx,
    ],
)
def test_features_are_profiled_in_one_scan(spark, small_warehouse, job):
    assert get_executed_plan(job(spark, small_warehouse)).count("FileScan") == 1


def test_small_indexes_avoid_shuffling_click_log(
    spark, small_warehouse, like_a_cluster
):
    plan = get_executed_plan(modelling.click_feature_table(spark, small_warehouse))
    assert "Exchange hashpartitioning" not in plan


def test_deduplication_and_term_counting_share_one_shuffle(spark, small_warehouse):
    plan = get_executed_plan(
        count_terms(text.forum_posts(spark, small_warehouse), ["the"])
    )
    assert plan.count("Exchange") == 1


def test_count_terms_scales_partitions_with_text_size(spark, monkeypatch):
    monkeypatch.setattr("featureloom.operators.terms.TEXT_BYTES_PER_TASK", 1_000)
    posts_df = spark.range(4_000).selectExpr(
        "id AS post_id", "'helix' AS title", "'wall' AS content_html"
    )
    partition_sizes = (
        count_terms(posts_df, ["the"]).groupBy(spark_partition_id()).count()
    )
    partition_sizes = [n_rows for _, n_rows in partition_sizes.collect()]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 300


def test_top_k_limit_is_applied_before_shuffle(spark, small_warehouse):
    plan = get_executed_plan(terms.post_keywords(spark, small_warehouse))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_tfidf_uses_skew_join_for_hot_term(spark, like_a_cluster, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    term = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    counts_df = spark.range(30_000).select(
        col("id").alias("post_id"), term.alias("term")
    )
    counts_df = materialize(counts_df.withColumn("tf", lit(1)), "test")
    assert "skew=true" in get_executed_plan(
        weigh_terms(counts_df, fit_idf(counts_df, 30_000))
    )
