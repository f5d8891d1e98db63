import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest

from featureloom import workspace
from featureloom.operators.sizing import map_concurrently
from featureloom.plans.clicks.log_files import click_class_subsample, ingest_click_log
from featureloom.plans.posts.exports import build_training_table
from featureloom.plans.quality import quarantine_lines
from featureloom.sources.archive import restore_click_log, restore_exports
from featureloom.sources.batch_tables import BatchLog, KeyedTable
from featureloom.sources.click_log import quarantined_rows, read_click_log
from featureloom.sources.passengers import write_predictions
from featureloom.sources.posts import parse_posts, read_posts
from featureloom.sources.tables import read_table
from featureloom.sources.text_files import drop_headers, read_csv_records, read_lines
from tests.awkward_tables import EXPORT_HEADER, EXPORTS, TABLES, make_ad_line
from tests.support import assert_same_rows, run_query


@pytest.fixture
def export_folder(spark, awkward_warehouse):
    return restore_exports(read_table(spark, awkward_warehouse, "post_files"))


def test_exports_are_restored_byte_for_byte(export_folder):
    files = Path(urlparse(export_folder).path).glob("*.csv")
    assert sorted(file.read_bytes() for file in files) == sorted(
        row[2].encode() for row in EXPORTS
    )


@pytest.mark.parametrize("block_bytes", [997, 20_000])
def test_split_read_matches_whole_file_read(
    spark, configure, export_folder, block_bytes
):
    expected = read_csv_records(spark, export_folder).collect()
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    assert_same_rows(
        read_csv_records(spark, export_folder, whole_file_bytes=50).collect(), expected
    )


def test_split_read_handles_boundaries_inside_records(spark, configure, tmp_path):
    (tmp_path / "export.csv").write_text(
        EXPORTS[2][2] + "\n" + EXPORTS[3][2], newline=""
    )
    expected = read_csv_records(spark, str(tmp_path)).collect()
    configure({"spark.sql.files.maxPartitionBytes": 7})
    assert_same_rows(
        read_csv_records(spark, str(tmp_path), whole_file_bytes=0).collect(), expected
    )


def test_read_posts_handles_crlf_line_endings(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(b'"1","a","b\r\nc","t"\r\n2,plain,,u\r\n')
    expected = [(1, "a", "b\r\nc", "t"), (2, "plain", None, "u")]
    assert_same_rows(read_posts(spark, str(tmp_path)).collect(), expected)


def test_drop_headers_uses_first_line_of_each_file_across_splits(
    spark, configure, tmp_path
):
    (tmp_path / "a.txt").write_text("z\n" + "a\nz\nm\n" * 20)
    (tmp_path / "b.txt").write_text("m\nz\n")
    configure({"spark.sql.files.maxPartitionBytes": 16})
    data_lines = [
        row.raw_line for row in drop_headers(read_lines(spark, str(tmp_path))).collect()
    ]
    assert sorted(data_lines) == ["a"] * 20 + ["m"] * 20 + ["z"]


@pytest.mark.parametrize("whole_file_bytes", [0, 1000])
@pytest.mark.parametrize("start", ["", "\ufeff"])
def test_trailing_comma_marks_record_as_truncated_only_at_eof(
    spark, tmp_path, whole_file_bytes, start
):
    for post_id, end in enumerate(["", "\n", '\n"9","cut']):
        record = f'"{post_id}","a","b",'
        (tmp_path / f"{post_id}.csv").write_text(
            f"{start}{EXPORT_HEADER}{record}\n{record}{end}"
        )
    posts = parse_posts(read_csv_records(spark, str(tmp_path), whole_file_bytes))
    assert sorted(posts.collect()) == [
        (post_id, "a", "b", None) for post_id in (0, 1, 1, 2, 2)
    ]


def test_byte_order_mark_is_stripped_only_at_start_of_file(spark, tmp_path):
    (tmp_path / "a.txt").write_text("\ufeffhead\nhead\n\ufeffhead\n")
    lines = read_lines(spark, str(tmp_path)).orderBy("place")
    assert [row.raw_line for row in lines.collect()] == ["head", "head", "\ufeffhead"]


def test_write_predictions_omits_header_and_rejects_existing_path(spark, tmp_path):
    predictions = spark.createDataFrame([(5, 1)], "passenger_id long, survived int")
    write_predictions(predictions, str(tmp_path / "out"))
    assert "".join(file.read_text() for file in tmp_path.glob("out/*.csv")) == "5,1\n"
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_predictions(predictions, str(tmp_path / "out"))


def test_training_table_reports_duplicate_ids(spark, tmp_path, caplog):
    export_path = tmp_path / "export.csv"
    output_path = str(tmp_path / "out")
    records = ['"1","The cat","","a b"', '"1","Dog","<p>x</p>","c"', '"2","","",""']
    export_path.write_text(EXPORT_HEADER + "\n".join(records))
    training_rows = build_training_table(spark, str(export_path), output_path, ["the"])
    expected = [("a", 1, "cat", None), ("b", 1, "cat", None), ("c", 1, "dog", "x")]
    assert_same_rows(training_rows.collect(), expected)
    assert spark.read.parquet(f"{output_path}/repeated_ids").collect() == [(1, 2)]
    assert "1 post ids occur more than once" in caplog.text
    with pytest.raises(FileExistsError):
        build_training_table(spark, str(export_path), output_path, [])


def test_every_log_position_is_accepted_or_quarantined(
    spark, awkward_warehouse, tmp_path
):
    log_path = restore_click_log(read_table(spark, awkward_warehouse, "ad_log_lines"))
    accepted = ingest_click_log(spark, log_path, str(tmp_path / "out")).collect()
    quarantined = quarantined_rows(spark.read.parquet(str(tmp_path / "out"))).collect()
    lines_by_position = {position: line for position, _, line in TABLES["ad_log_lines"]}
    assert sorted(row.log_pos for row in accepted + quarantined) == sorted(
        lines_by_position
    )
    assert all(row.raw_line == lines_by_position[row.log_pos] for row in quarantined)
    assert {row.reason for row in quarantined} == {
        "blank",
        "bad_fields",
        "bad_label",
        "bad_number",
    }


def test_ingest_assigns_log_positions_across_files_and_splits(
    spark, configure, tmp_path
):
    (tmp_path / "log").mkdir()
    lines = [make_ad_line(integer=str(n)) if n % 10 else "junk" for n in range(60)]
    (tmp_path / "log/day_1").write_text("\n".join(lines[:15]))
    (tmp_path / "log/day_2").write_text("\n".join(lines[15:]))
    configure({"spark.sql.files.maxPartitionBytes": 500})
    df = ingest_click_log(
        spark, str(tmp_path / "log"), str(tmp_path / "out"), positioned=False
    )
    assert sorted(df.select("log_pos", "i1").collect()) == [
        (n, n) for n in range(60) if n % 10
    ]


def test_quarantine_records_file_and_position_of_invalid_lines(
    spark, awkward_warehouse, tmp_path
):
    tables = {
        "unlabeled_lines": read_table(spark, awkward_warehouse, "unlabeled_lines")
    }
    quarantine_lines(tables, str(tmp_path / "bad"))
    quarantined = spark.read.parquet(str(tmp_path / "bad")).select(
        "file_id", "position", "status"
    )
    expected = [
        (1, 2, "header"),
        (1, 17, "bad_fields"),
        (1, 20, "bad_number"),
        (1, 23, "blank"),
    ]
    assert_same_rows(quarantined.collect(), expected)


def test_subsample_is_written_in_log_order_and_round_trips(
    spark, small_warehouse, like_a_cluster, tmp_path
):
    output_path = tmp_path / "sample"
    sample = click_class_subsample(spark, small_warehouse, output_path=str(output_path))
    sampled_positions = {row.log_pos for row in sample.collect()}
    impressions = run_query(small_warehouse, "FROM ad_impressions ORDER BY log_pos")
    expected = [row[1:] for row in impressions if row[0] in sampled_positions]
    output_text = "".join(
        part.read_text() for part in sorted(output_path.glob("part-*"))
    )
    assert output_text.splitlines() == [
        "\t".join("" if field is None else str(field) for field in row)
        for row in expected
    ]
    assert_same_rows(read_click_log(spark, str(output_path)).collect(), expected)


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id long")
    assert log.read().collect() == []
    with pytest.raises(Exception, match="lost"):
        log.append(
            spark.range(9).filter("id < 8 OR raise_error('lost') IS NULL"), batch=0
        )
    assert log.read().collect() == []
    log.append(spark.range(1), batch=0)
    log.append(spark.range(5), batch=0)
    log.append(spark.range(1), batch=1)
    assert sorted(log.read().collect()) == [(0, 0), (0, 1)]


def test_upsert_replaces_all_rows_for_key_across_snapshots(spark, tmp_path):
    schema = "key string, value int"
    table, expected = KeyedTable(spark, str(tmp_path), schema, "key", max_deltas=2), []
    for batch_id, keys in enumerate(["aab", "bbc", "b", "ad", "dde"]):
        rows = [(key, batch_id) for key in keys]
        table.upsert(spark.createDataFrame(rows, schema), batch_id)
        table.upsert(spark.createDataFrame([("again", 0)], schema), batch_id)
        expected = [row for row in expected if row[0] not in keys] + rows
        assert_same_rows(table.read().collect(), expected)
    assert {row.batch for row in table.history().collect()} == {3, 4}


def test_upsert_reads_and_compacts_only_affected_key_ranges(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id long, value int", "id", 2, rows_per_range=1000
    )
    table.upsert(spark.range(8192).selectExpr("id", "0 AS value"), 0)
    for batch_id in range(1, 8):
        table.upsert(
            spark.range(batch_id, batch_id + 1).selectExpr(
                "id", f"{batch_id} AS value"
            ),
            batch_id,
        )

    assert table.history(spark.range(5000, 5001)).count() == 1024
    assert {row.batch for row in table.history(spark.range(1)).collect()} == {6, 7}
    superseded = table.superseded_folders()
    assert superseded == [
        f"{tmp_path}/key_range=0/batch={batch_id}" for batch_id in range(6)
    ]
    for folder in superseded:
        shutil.rmtree(folder)
    assert_same_rows(table.read().collect(), [(n, n * (n < 8)) for n in range(8192)])


def test_scratch_tables_are_written_to_configured_folder(spark):
    table = workspace.materialize(spark.range(3), "numbers")
    folder = urlparse(
        spark.conf.get("spark.checkpoint.dir", workspace.get_shared_folder(spark))
    ).path
    assert all(urlparse(file).path.startswith(folder) for file in table.inputFiles())


def test_temporary_tables_context_cleans_up_only_its_own_intermediates(spark):
    df = spark.range(1, numPartitions=1)
    tables = [workspace.materialize(df, "before")]
    with workspace.temporary_tables(spark):
        tables.append(workspace.materialize(df, "inside"))
        tables.append(
            workspace.write_table(df, workspace.scratch_path(spark, "result"))
        )
    files_exist = [
        Path(urlparse(table.inputFiles()[0]).path).exists() for table in tables
    ]
    assert files_exist == [True, False, True]


def test_temporary_tables_context_cleans_up_after_concurrent_jobs(spark):
    df = spark.range(1, numPartitions=1)
    with workspace.temporary_tables(spark):
        tables = map_concurrently(
            spark, lambda name: workspace.materialize(df, name), "ab"
        )
        files = [Path(urlparse(table.inputFiles()[0]).path) for table in tables]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_local_temporary_folder_is_rejected_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace._create_temporary_folder("yarn")
