"""Test jobs on small tables against hand-calculated expected results."""

from datetime import datetime
from math import log, sqrt

import pytest

from featureloom.plans.clicks import modelling
from featureloom.plans.clicks import profiles as clicks
from featureloom.plans.passengers import features, profiles
from featureloom.plans.posts import exports, tags, terms, text
from featureloom.streaming import backfills
from tests.awkward_tables import make_ad_line
from tests.support import assert_same_rows, arrow_to_rows, write_warehouse

NINE = datetime(2024, 1, 1, 9)
TEN = datetime(2024, 1, 1, 10)


def make_passenger_row(pclass, sex, age, fare, embarked):
    return (pclass, "A, Mr. B", sex, age, 0, 0, "1", fare, None, embarked)


def make_impression_row(position, clicked, i1, c1):
    return (position, clicked, i1, *[None] * 12, c1, *[None] * 25)


TABLES = {
    "labeled_passengers": [
        (0, 1, *make_passenger_row(1, "female", 40.0, 100.0, "C")),
        (1, 0, *make_passenger_row(3, "male", 20.0, 1.0, "S")),
        (2, 1, *make_passenger_row(2, "female", None, 10.0, "")),
        (3, 0, *make_passenger_row(3, "male", 0.0, 10.0, None)),
        (4, None, *make_passenger_row(None, "male", 99.0, 5.0, "S")),
    ],
    "unlabeled_passengers": [(9, *make_passenger_row(1, "male", 1.0, 1.0, "Q"))],
    "stop_words": [("the",), ("is",)],
    "forum_posts": [
        (1, "The cat,\ncat", "<b>dog</b>", "a b"),
        (1, "The cat,\ncat", "<b>dog</b>", "a b"),
        (2, "Dog", "a\r\nb", "a a"),
        (3, "Ké-r_2?", None, None),
    ],
    "post_files": [
        (
            1,
            TEN,
            '"2","New","K<sub>2</sub>Z isn\'t &mdash; Kel-Vor\'s","n"\n"1","Gone","x",\n',
        ),
        (2, NINE, '"2","Old","","o"\n"7","Cut","off",'),
    ],
    "ad_impressions": [
        *[make_impression_row(n, int(n < 3), 5, "x") for n in range(4)],
        *[
            make_impression_row(10 + n, int(n < 1), [None, -3, 0, 10][n], "y")
            for n in range(4)
        ],
        make_impression_row(20, 1, 99, None),
        make_impression_row(30, 0, 99, "y"),
    ],
    "ad_log_lines": [
        (1, NINE.replace(minute=45), make_ad_line("1", "7", "x")),
        (1, NINE.replace(minute=45), make_ad_line("1", "7", "x")),
        (2, TEN, "junk"),
        (3, NINE, make_ad_line("0", "500", "z")),
    ],
}
ONE_POST, TWO_POSTS = log(4 / 2), log(4 / 3)
EXAMPLES = {
    (features.impute_mode, "passenger_id > 1"): [
        ("labeled", 2, "C", True),
        ("labeled", 3, "C", True),
        ("unlabeled", 9, "Q", False),
    ],
    (profiles.count_by_category, "feature = 'embarked'"): [
        ("embarked", "", 2, 0),
        ("embarked", "C", 1, 0),
        ("embarked", "Q", 0, 1),
        ("embarked", "S", 2, 0),
    ],
    (profiles.age_policy_profile, "age_bucket <> 2"): [
        ("zero", 0, 2, 1, 0.5),
        ("mean", 4, 2, 1, 0.5),
        *[(policy, 5, 1, 1, 1.0) for policy in ("zero", "mean", "drop")],
    ],
    (features.fold_feature_selection, "feature = 'sex_index' AND fold IN (0, 1, 9)"): [
        (0, "sex_index", 3, 7.0, 3.0, 1),
        (1, "sex_index", 3, 40.0, 3.0, 1),
        (9, "sex_index", 4, 30.25, 4.0, 1),
    ],
    (profiles.roc_curve, "true"): [
        (1, 100.0, 1, 0, 0.5, 0.0),
        (2, 10.0, 2, 1, 1.0, 0.5),
        (3, 1.0, 2, 2, 1.0, 1.0),
    ],
    (profiles.fare_class_correlation, "true"): [
        ("pearson", 4, -119.25 / sqrt(6540.75 * 2.75)),
        ("pearson_log", 4, -2 / sqrt(2 * 2.75)),
        ("spearman", 4, -3.75 / 4.5),
    ],
    (exports.scan_delimited_records, "file_id = 2"): [
        (2, '"2","Old","","o', 4),
        (2, '7","Cut","off",', 3),
    ],
    (exports.scan_multiline_csv, "post_id <> 2"): [(1, "Gone", "x", None)],
    (exports.tag_training_table, "tag = 'n'"): [
        ("n", 2, "new", "k 2 z isnt mdash kelvors")
    ],
    (exports.parsed_tag_training_table, "true"): [
        ("n", 2, "new", "k2z nt — kelvor s"),
        ("o", 2, "old", None),
    ],
    (text.remove_newlines, "true"): [
        *[(1, "The cat,cat", "<b>dog</b>")] * 2,
        (2, "Dog", "a\rb"),
        (3, "Ké-r_2?", None),
    ],
    (text.normalize_non_word, "true"): [
        *[(1, "the cat cat")] * 2,
        (2, "dog"),
        (3, "k r_2"),
    ],
    (text.tokenize_words, "post_id <> 2"): [
        *[(1, 1, "the", "the", True), (1, 2, "cat,", "cat", False)] * 2,
        *[(1, 3, "cat", "cat", False)] * 2,
        (3, 1, "ké-r_2?", "kér2", False),
    ],
    (terms.term_idf, "length(term) = 3"): [
        ("cat", 2, 1, ONE_POST),
        ("dog", 2, 2, TWO_POSTS),
    ],
    (terms.post_tfidf, "post_id = 1"): [
        (1, "cat", 2, 2 * ONE_POST),
        (1, "dog", 1, TWO_POSTS),
    ],
    (terms.post_keywords, "post_id > 1"): [
        (2, 1, "a", ONE_POST),
        (2, 2, "b", ONE_POST),
        (2, 3, "dog", TWO_POSTS),
        (3, 1, "kér2", ONE_POST),
    ],
    (tags.tag_frequencies, "true"): [
        ("a", 2, 2 / 3, 1, 2 / 3),
        ("b", 1, 1 / 3, 2, 1.0),
    ],
    (tags.tag_cooccurrence, "true"): [("a", "b", 1, 2, 1)],
    (tags.tag_term_chi_square, "true"): [("b", 1, "cat", 1, 2.0)],
    (tags.tag_naive_bayes_model, "length(term) = 3"): [
        ("a", "cat", 2, log(3 / 10), log(3 / 5)),
        ("a", "dog", 2, log(3 / 10), log(3 / 5)),
        ("b", "cat", 2, log(3 / 7), log(2 / 5)),
        ("b", "dog", 1, log(2 / 7), log(2 / 5)),
    ],
    (clicks.click_feature_summary, "feature IN ('i1', 'i2', 'c1')"): [
        ("i1", 1, 5, "5", 4, -3, 99, 25.0),
        ("i2", 10, 0, None, 0, None, None, None),
        ("c1", 1, 2, "y", 5, None, None, None),
    ],
    (clicks.click_rate_by_bucket, "feature = 'i1'"): [
        ("i1", -2, 1, 1, 1.0),
        ("i1", -1, 1, 0, 0.0),
        ("i1", 0, 1, 0, 0.0),
        ("i1", 1, 4, 3, 0.75),
        ("i1", 2, 3, 1, 1 / 3),
    ],
    (clicks.click_rate_drift, "slice_no IN (30, 40, 85, 90)"): [
        (30, 3, 3, 1, 0, 0.0, 0.75),
        (40, 10, 10, 1, 1, 1.0, 0.8),
        (90, 30, 30, 1, 0, 0.0, 0.5),
    ],
    (modelling.click_rate_baseline, "feature IN ('c1', 'c2')"): [
        ("c1", 2, 1, 1.0),
        ("c2", 2, 0, 0.5),
    ],
    (clicks.click_feature_shift, "feature IN ('i1', 'i2', 'c1')"): [
        ("i1", 0.1, 0.0, 1, 0.6),
        ("i2", 1.0, 1.0, 0, 0.0),
        ("c1", 0.1, 0.0, 1, 0.6),
    ],
    (backfills.stream_hourly_click_rate, "true"): [
        (NINE, 2, 0, 1, 0.5),
        (TEN, 0, 1, 0, None),
    ],
    (backfills.tag_table_upsert, "true"): [("n", 2, "new", "k 2 z isnt mdash kelvors")],
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("examples"), **TABLES)


@pytest.mark.parametrize(
    ("job", "shown"), EXAMPLES, ids=[job.__name__ for job, _ in EXAMPLES]
)
def test_job_output_matches_expected_rows(spark, warehouse, job, shown):
    assert_same_rows(
        arrow_to_rows(job(spark, warehouse).filter(shown).toArrow()),
        EXAMPLES[job, shown],
    )
