"""Check that the exact (non-approximate) jobs match their reference SQL queries."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from featureloom.llm import jobs, sql
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    apply_random_edits,
    prose,
    generate_words,
)

SQL_BY_JOB = {
    jobs.repeated_passages: sql.REPEATED_PASSAGES,
    jobs.duplicate_components: sql.DUPLICATE_COMPONENTS,
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    base = prose("base", 150)
    chain = generate_words("chain", 200)
    texts = [text for _, text, _ in EDGE_CASE_DOCUMENTS] + [
        "x" * 99,
        "x" * 100,
        "x" * 101,
        "é" * 300,
    ]
    texts += [
        base,
        base,
        base.upper(),
        apply_random_edits(base, 0, 2),
        f"{base} {prose(1, 30)} {base}",
    ]
    texts += [" ".join(chain[9 * n : 9 * n + 100]) for n in range(10)]
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    documents = pa.table({"doc_id": range(10, 10 - len(texts), -1), "text": texts})
    pq.write_table(documents, corpus_dir / "documents.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("tables", ["medium_warehouse", "odd_corpus"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, request, job, tables):
    warehouse = request.getfixturevalue(tables)
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{warehouse}/documents.parquet'")
    actual = job(spark, warehouse)
    expected = conn.sql(SQL_BY_JOB[job])
    assert actual.columns == expected.columns
    assert sorted(actual.collect()) == sorted(expected.fetchall())
