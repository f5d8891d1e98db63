import pickle
import re
from collections import Counter

import pytest

from featureloom.models import tag_classifier
from featureloom.models.tag_classifier import TagClassifier
from featureloom.operators.tags import distinct_post_tags
from featureloom.operators.terms import count_posts, fit_idf, count_terms, weigh_terms
from featureloom.plans.posts import sql
from featureloom.plans.posts import tags as tag_plans
from featureloom.plans.posts.tags import (
    suggest_missing_tags,
    tag_prediction,
    tag_prediction_quality,
)
from featureloom.plans.posts.text import forum_posts
from featureloom.sources.tables import read_stop_words
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    group_by_key,
    get_executed_plan,
    run_query,
    write_warehouse,
)


@pytest.fixture(scope="module")
def true_tags(medium_warehouse):
    return set(run_query(medium_warehouse, sql.EXPLODE_TAGS))


@pytest.fixture(scope="module")
def predictions(spark, medium_warehouse):
    return tag_prediction(spark, medium_warehouse).collect()


@pytest.mark.parametrize(
    "limits", [{"head_cells": 0}, {"head_cells": 5_000, "tags_per_block": 60}]
)
def test_scores_do_not_depend_on_what_is_broadcast(
    spark, small_warehouse, tmp_path, limits
):
    posts = forum_posts(spark, small_warehouse)
    tags = distinct_post_tags(posts)
    counts = count_terms(posts, read_stop_words(spark, small_warehouse))
    TagClassifier.fit(tags, counts, "tf", str(tmp_path))
    untagged = posts.select("post_id").subtract(tags.select("post_id"))
    found = TagClassifier.load(spark, str(tmp_path)).top_tags(
        untagged, counts, "tf", 3, **limits
    )
    assert not untagged.isEmpty()
    assert_matches_sql(found, small_warehouse, sql.SUGGEST_MISSING_TAGS)


def test_without_any_known_term_the_priors_decide(spark, tmp_path):
    posts = [(1, None, None, "b a"), (2, "", None, "b"), (3, "novel words", None, None)]
    warehouse = write_warehouse(tmp_path, forum_posts=posts)
    found = suggest_missing_tags(spark, warehouse)
    assert sorted(found.drop("score").collect()) == [(3, 1, "b"), (3, 2, "a")]
    assert_matches_sql(found, warehouse, sql.SUGGEST_MISSING_TAGS)


def test_held_out_posts_teach_nothing_and_are_predicted_even_without_text(
    spark, tmp_path
):
    posts = [
        (1, "helix strand", None, "dna"),
        (2, "membrane wall", None, "cell"),
        (3, "wall", None, "cell"),
        (5, "helix helix", None, "dna unseen"),
        (-10, None, None, "dna"),
        (15, "helix", None, None),
    ]
    found = tag_prediction(spark, write_warehouse(tmp_path, forum_posts=posts))
    assert sorted(found.collect()) == [
        (-10, 1, "cell", False),
        (-10, 2, "dna", True),
        (5, 1, "dna", True),
        (5, 2, "cell", False),
    ]


def test_predictions_beat_guessing_the_commonest_tags(true_tags, predictions):
    training = Counter(tag for post_id, tag in true_tags if post_id % 5)
    held_out = Counter(tag for post_id, tag in true_tags if post_id % 5 == 0)
    guessed = [held_out[tag] for tag, _ in training.most_common(3)]
    by_post = group_by_key((row.post_id, row.tag) for row in predictions)
    assert by_post.keys() == {post_id for post_id, _ in true_tags if post_id % 5 == 0}
    assert all(len(set(tags) & training.keys()) == 3 for tags in by_post.values())
    assert all(
        row.is_correct == ((row.post_id, row.tag) in true_tags) for row in predictions
    )
    assert (
        sum(row.is_correct for row in predictions if row.place == 1) >= 2 * guessed[0]
    )
    assert sum(row.is_correct for row in predictions) >= 1.5 * sum(guessed)


def test_quality_counts_the_predictions(
    spark, medium_warehouse, true_tags, predictions
):
    true = Counter(tag for post_id, tag in true_tags if post_id % 5 == 0)
    predicted = Counter(row.tag for row in predictions)
    correct = Counter(row.tag for row in predictions if row.is_correct)

    def quality(tag):
        divisors = [predicted[tag], true[tag], (true[tag] + predicted[tag]) / 2]
        ratios = [correct[tag] / divisor if divisor else None for divisor in divisors]
        return (tag, true[tag], predicted[tag], correct[tag], *ratios)

    expected = map(quality, {tag for _, tag in true_tags})
    assert_same_rows(
        tag_prediction_quality(spark, medium_warehouse).collect(), expected
    )


def predict_best_of_many_tags(spark, n_posts, n_tags):
    """Posts of one term that is not broadcast, and that each later tag has seen more often."""
    tags = spark.range(n_tags).selectExpr("string(id) AS tag", "id + 1 AS n_uses")
    model = TagClassifier(
        tags.selectExpr("tag", "'helix' AS term", "n_uses"),
        tags.selectExpr(
            "tag", "-1D AS log_prior", "1D AS smoothing", "9D AS log_total"
        ),
    )
    counts = spark.range(n_posts).selectExpr(
        "id AS post_id", "'helix' AS term", "2 AS tf"
    )
    return model.top_tags(counts.select("post_id"), counts, "tf", 1, head_cells=0)


def test_posts_are_scored_in_chunks_without_shuffling_their_tags(spark, monkeypatch):
    monkeypatch.setattr(tag_classifier, "MAX_CHUNK_POSTS", 30)
    best = predict_best_of_many_tags(spark, n_posts=100, n_tags=50)
    assert not re.search(
        r"hashpartitioning\(post_id#\w+, slot", get_executed_plan(best)
    )
    assert sorted(row[:3] for row in best.collect()) == [
        (n, 1, "49") for n in range(100)
    ]


def test_quality_is_reported_without_shuffling_the_tags_of_each_post(spark, tmp_path):
    posts = [
        (1, "helix", None, "dna"),
        (2, "wall", None, "cell"),
        (5, "helix", None, "dna"),
    ]
    report = tag_prediction_quality(spark, write_warehouse(tmp_path, forum_posts=posts))
    planned = report._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(post_id#\w+, slot", planned)
    assert sorted(row[:4] for row in report.collect()) == [
        ("cell", 0, 1, 0),
        ("dna", 1, 1, 1),
    ]


def test_what_python_receives_does_not_grow_with_posts_times_tags(spark, monkeypatch):
    frame, inputs = type(spark.range(0)), []
    map_in_arrow = frame.mapInArrow

    def recording(rows, *arguments):
        inputs.append(rows)
        return map_in_arrow(rows, *arguments)

    monkeypatch.setattr(frame, "mapInArrow", recording)
    predict_best_of_many_tags(spark, n_posts=1_000, n_tags=500)
    assert 0 < sum(rows.toArrow().nbytes for rows in inputs) < 50 * (1_000 + 500)


def test_weighing_the_sums_gives_the_model_of_weighed_posts(
    spark, small_warehouse, tmp_path
):
    posts = forum_posts(spark, small_warehouse)
    tags = distinct_post_tags(posts)
    counts = count_terms(posts, ["the"])
    idf = fit_idf(counts, count_posts(posts))
    by_sum = TagClassifier.fit(tags, counts, "tf", str(tmp_path / "sums"), idf=idf)
    by_post = TagClassifier.fit(
        tags, weigh_terms(counts, idf), "tfidf", str(tmp_path / "posts")
    )
    assert_same_rows(by_sum.parameters().collect(), by_post.parameters().collect())


def test_only_held_out_posts_are_weighed_one_by_one(spark, tmp_path, monkeypatch):
    weighed = []

    def recording(counts, idf):
        weighed.extend(row.post_id for row in counts.collect())
        return weigh_terms(counts, idf)

    monkeypatch.setattr(tag_plans, "weigh_terms", recording)
    posts = [
        (1, "helix", None, "dna"),
        (2, "wall", None, "cell"),
        (5, "helix", None, "dna"),
    ]
    report = tag_prediction_quality(spark, write_warehouse(tmp_path, forum_posts=posts))
    assert weighed == [5]
    assert sorted(row[:4] for row in report.collect()) == [
        ("cell", 0, 1, 0),
        ("dna", 1, 1, 1),
    ]


@pytest.mark.parametrize("head_cells", [0, tag_classifier.HEAD_CELLS])
def test_python_holds_equal_gains_of_a_term_only_once(spark, monkeypatch, head_cells):
    frame = type(spark.range(0))
    context = spark.sparkContext
    sizes = []
    map_in_arrow = frame.mapInArrow
    broadcast = context.broadcast

    def recording_rows(rows, *arguments):
        sizes.append(rows.toArrow().nbytes)
        return map_in_arrow(rows, *arguments)

    def recording_broadcast(value):
        sizes.append(len(pickle.dumps(value)))
        return broadcast(value)

    monkeypatch.setattr(frame, "mapInArrow", recording_rows)
    monkeypatch.setattr(context, "broadcast", recording_broadcast)
    n_tags, n_terms = 1_000, 50
    tags = spark.range(n_tags).selectExpr("string(id) AS tag")
    counts = spark.range(n_terms).selectExpr(
        "id AS post_id", "string(id) AS term", "1 AS tf"
    )
    model = TagClassifier(
        tags.crossJoin(counts).selectExpr(
            "tag", "term", "if(tag = term, 9, 1) AS n_uses"
        ),
        tags.selectExpr(
            "tag", "-1D AS log_prior", "1D AS smoothing", "9D AS log_total"
        ),
    )
    best = model.top_tags(
        counts.select("post_id"), counts, "tf", 1, head_cells=head_cells
    )
    assert sorted(row[:3] for row in best.collect()) == [
        (n, 1, str(n)) for n in range(n_terms)
    ]
    assert 0 < sum(sizes) < 3 * n_tags * n_terms
