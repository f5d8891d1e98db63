"""Run the jobs with production settings on sample tables and compare to Python reference results."""

import hashlib
import html
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from featureloom.llm import jobs
from tests.llm.plain import (
    components_with_edge_counts,
    exact_nearest_neighbours,
    repeated_spans,
    word_count,
)
from tests.support import assert_same_rows, group_by_key, pairwise_auc


def read(warehouse, name, *columns):
    table = pq.read_table(f"{warehouse}/{name}.parquet", columns=list(columns))
    return sorted(zip(*table.to_pydict().values()))


@pytest.fixture(scope="module")
def documents(small_warehouse):
    return read(small_warehouse, "documents", "doc_id", "text", "source")


def test_shards_contain_all_documents_and_are_balanced_by_size(
    spark, small_warehouse, documents
):
    rows = jobs.balanced_shards(spark, small_warehouse).collect()
    encoded_texts = [(doc_id, text.encode()) for doc_id, text, _ in documents]
    assert sorted(row[:3] for row in rows) == [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_texts
    ]
    shards = group_by_key((row.shard, row) for row in rows)
    assert all(
        sorted(row.slot for row in shard_rows) == [*range(len(shard_rows))]
        for shard_rows in shards.values()
    )
    sizes = [sum(row.size for row in shards[shard_id]) for shard_id in range(8)]
    assert max(sizes) <= 1.03 * min(sizes)


def test_flags_documents_containing_benchmark_items(spark, medium_warehouse):
    def normalize_text(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [
        normalize_text(text) for (text,) in read(medium_warehouse, "benchmark", "text")
    ]
    texts = [
        (doc_id, normalize_text(text))
        for doc_id, text in read(medium_warehouse, "documents", "doc_id", "text")
    ]
    rows = jobs.contaminated_documents(spark, medium_warehouse).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts
    ]


def test_repeated_passages_match_brute_force(spark, small_warehouse, documents):
    expected = [
        (*counts, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *counts, spans, retained_bytes in repeated_spans(documents, 100)
    ]
    assert sorted(jobs.repeated_passages(spark, small_warehouse).collect()) == expected


def test_duplicate_components_match_brute_force(spark, small_warehouse, documents):
    actual = jobs.duplicate_components(spark, small_warehouse).collect()
    assert sorted(actual) == components_with_edge_counts(documents)


def test_source_mix_targets_one_and_a_half_epochs(spark, small_warehouse, documents):
    rows = jobs.source_mix(spark, small_warehouse).collect()
    sizes = [(doc_id, word_count(text)) for doc_id, text, _ in documents]
    assert sorted(row[:2] for row in rows) == sizes
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(size for _, size in sizes))


def test_toxicity_auc_and_accuracy_on_held_out_documents(spark, medium_warehouse):
    labels = dict(read(medium_warehouse, "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, medium_warehouse).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    test_set = [
        (labels[row.doc_id], row)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert pairwise_auc((label, row.score) for label, row in test_set) > 0.8
    assert np.mean([label == row.predicted for label, row in test_set]) > 0.93


def test_url_models_agree_with_most_rule_verdicts(spark, medium_warehouse):
    rule_matches = (
        jobs.url_verdicts(spark, medium_warehouse).filter("rule IS NOT NULL").collect()
    )
    assert np.mean([row.verdict == row.model_verdict for row in rule_matches]) > 0.8


def test_page_texts_match_article_blocks(spark, medium_warehouse):
    def extract_article_text(page):
        blocks = re.split(
            "<p>|</h1>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read(medium_warehouse, "pages", "page_id", "url", "html")
    rows = sorted(jobs.page_texts(spark, medium_warehouse).collect())
    assert [row[:3] for row in rows] == [
        (page_id, url, extract_article_text(page)) for page_id, url, page in pages
    ]
    assert all(row.n_chars == len(row.text) for row in rows)


def test_recall_of_similar_embeddings(spark, medium_warehouse):
    embeddings = np.array(
        [row[1] for row in read(medium_warehouse, "embeddings", "vec_id", "embedding")]
    )
    expected = list(
        exact_nearest_neighbours(embeddings, range(0, len(embeddings), 20), 20)
    )
    actual = jobs.similar_embeddings(spark, medium_warehouse).collect()
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)


def test_token_digests_match_reference_tokenizer(spark, small_warehouse, documents):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{jobs.TOKENIZER_FILE}"
    )
    expected, offset = [], 0
    for doc_id, text, _ in documents:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_same_rows(jobs.token_digests(spark, small_warehouse).collect(), expected)
