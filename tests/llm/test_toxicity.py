import pytest

from featureloom.llm.toxicity import drop_toxic, fit_toxicity, toxicity_score
from tests.llm.corpus import TOXIC_WORDS, EDGE_CASE_DOCUMENTS, insulting, prose, table
from tests.support import pairwise_auc

LABELS_SCHEMA = "doc_id long, toxic int"
ROWS = [(n, (prose if n % 4 else insulting)(n, 20 + n % 200), "a") for n in range(600)]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    labels += [(0, 1), (1, None), (2, 7), (None, 1), (9001, 0), (9006, 0), (123456, 1)]
    return fit_toxicity(
        table(spark, ROWS + EDGE_CASE_DOCUMENTS), table(spark, labels, LABELS_SCHEMA)
    )


def test_classifies_held_out_documents(spark, model):
    scores = (
        table(spark, ROWS[400:])
        .select("doc_id", toxicity_score(model, "text"))
        .collect()
    )
    assert pairwise_auc((int(n % 4 == 0), score) for n, score in scores) > 0.99
    assert sum((score >= 0.5) != (n % 4 == 0) for n, score in scores) <= 2


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark, model):
    long_text = prose(1, 100_000)
    rows = [
        (1, long_text, "a"),
        (2, f"{long_text} {insulting(2, 120).upper()}", "a"),
        *EDGE_CASE_DOCUMENTS,
    ]
    documents = table(spark, rows)
    assert (
        drop_toxic(documents, model).collect()
        == documents.filter("NOT doc_id <=> 2").collect()
    )


def test_score_increases_with_toxic_word_count_in_window(model):
    texts = [
        f"{' '.join(TOXIC_WORDS[4 - n :])} {prose(3, 100)}".encode() for n in (0, 1, 4)
    ]
    clean_score, one_word_score, four_word_score = model.scores(texts)
    assert clean_score < one_word_score < four_word_score and four_word_score >= 0.5


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    documents = table(spark, ROWS)
    labels = [(n, int(n % 4 == 0)) for n in range(600)]
    base_model, repartitioned_model, large_sample_model = (
        fit_toxicity(df, table(spark, labels, LABELS_SCHEMA), max_texts=max_texts)
        for df, max_texts in [
            (documents, 80),
            (documents.repartition(3), 80),
            (documents, 600),
        ]
    )
    assert base_model == repartitioned_model != large_sample_model


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(1, 0), (2, 0)]])
def test_drops_nothing_when_labels_lack_a_class(spark, labels):
    documents = table(spark, ROWS[:20])
    model = fit_toxicity(documents, table(spark, labels, LABELS_SCHEMA))
    assert drop_toxic(documents, model).count() == 20


def test_empty_table_returns_no_rows(spark):
    documents = table(spark, [])
    assert drop_toxic(
        documents, fit_toxicity(documents, table(spark, [(1, 1)], LABELS_SCHEMA))
    ).isEmpty()
