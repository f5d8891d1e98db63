from collections import Counter

import pytest

import corpus_pipeline
from featureloom.workspace import write_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    apply_random_edits,
    insulting,
    prose,
    table,
)
from tests.support import group_by_key

BENCHMARK_ITEM = prose("item", 30)
CLEAN_DOCUMENTS = [(n, prose(n, 120), "abc"[n % 3]) for n in range(150)] + [
    (150, prose(150, 30_000), "a")
]
TOXIC_DOCUMENTS = [(200 + n, insulting(200 + n, 120), "a") for n in range(50)]
DUPLICATE_DOCUMENTS = [
    (300, CLEAN_DOCUMENTS[0][1], "b"),
    (301, apply_random_edits(CLEAN_DOCUMENTS[1][1], 0, 1), "c"),
    EDGE_CASE_DOCUMENTS[5],
]
CONTAMINATED_DOCUMENTS = [(400, f"{prose(400, 80)} {BENCHMARK_ITEM}", "a")]


def write_tables(spark, warehouse_dir, documents):
    labels = [
        (row[0], int(row in TOXIC_DOCUMENTS))
        for row in CLEAN_DOCUMENTS[:140] + TOXIC_DOCUMENTS[:45]
    ]
    tables = {
        "documents": table(spark, documents),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(warehouse_dir / f"{name}.parquet"))
    return str(warehouse_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = (
        CLEAN_DOCUMENTS
        + TOXIC_DOCUMENTS
        + DUPLICATE_DOCUMENTS
        + CONTAMINATED_DOCUMENTS
        + list(dict.fromkeys(EDGE_CASE_DOCUMENTS))
    )
    warehouse = write_tables(spark, tmp_path, rows)
    results = [spark.read.parquet(f"{warehouse}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            write_table(stage(spark, results[-1], warehouse), str(tmp_path / name))
        )
    assert all(result.columns == results[0].columns for result in results[:-1])

    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = (
        Counter(row[:3] for row in result.collect()) for result in results
    )
    assert (raw - non_toxic, non_toxic - deduplicated) == (
        Counter(TOXIC_DOCUMENTS),
        Counter(DUPLICATE_DOCUMENTS),
    )
    assert deduplicated - decontaminated == Counter(CONTAMINATED_DOCUMENTS)
    assert mixed == sharded and mixed <= decontaminated + decontaminated

    def count_words(row_counts):
        return sum(len((text or "").split()) for _, text, _ in row_counts.elements())

    assert count_words(mixed) == pytest.approx(
        1.5 * count_words(decontaminated), abs=30_000
    )
    slots_by_shard = group_by_key(results[-1].select("shard", "slot").collect())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert result.isEmpty() and {"doc_id", "text", "shard", "slot"} <= set(
        result.columns
    )


def test_resumed_run_skips_completed_stages(spark, tmp_path, monkeypatch, capsys):
    calls = []

    def filter_even_ids(spark, docs, sf_dir):
        calls.append("even")
        return docs.filter("doc_id % 2 = 0")

    def fail_once(spark, docs, sf_dir):
        shard_expr = (
            "5" if "shard" in calls else "if(doc_id = 4, raise_error('lost'), 5)"
        )
        calls.append("shard")
        return docs.selectExpr("doc_id", f"{shard_expr} AS shard")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", filter_even_ids), ("shard", fail_once)]
    )
    warehouse = write_tables(spark, tmp_path, CLEAN_DOCUMENTS[:6])
    output = str(tmp_path / "output")
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, warehouse, output)
    corpus_pipeline.main(["--warehouse", warehouse, "--output", output])
    assert "|5|3|" in capsys.readouterr().out.replace(" ", "")
    rows = corpus_pipeline.run(spark, warehouse, output).collect()
    assert sorted(rows) == [(0, 5), (2, 5), (4, 5)] and calls == [
        "even",
        "shard",
        "shard",
    ]
