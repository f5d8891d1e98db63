"""Test that small files are grouped into shared tasks, since each task adds driver overhead."""

import gzip

import pytest

from featureloom.sources.posts import parse_posts, record_version
from featureloom.sources.text_files import read_csv_records
from featureloom.streaming import posts
from featureloom.streaming.feed import MIN_LISTING_TASKS, Feed


@pytest.fixture
def n_files(spark):
    return 4 * max(MIN_LISTING_TASKS, spark.sparkContext.defaultParallelism)


@pytest.fixture
def feed(tmp_path, n_files):
    (landing_dir := tmp_path / "landing").mkdir()
    # The posts are synthetic test data.
    for post_id in range(n_files):
        (landing_dir / f"export_{post_id}_0.csv").write_text(
            f'"{post_id}","Helix","<p>Wall</p>","dna"\n'
        )
    return Feed(str(landing_dir), str(tmp_path / "progress"))


def get_max_tasks_per_stage(spark, query):
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return max(stage.numTasks for stage in stages if stage)


def test_merge_avoids_one_task_per_file(spark, feed, n_files, tmp_path):
    table = posts.TagTable(spark, str(tmp_path / "table"), ["the"])
    assert get_max_tasks_per_stage(spark, table.follow(feed)) <= n_files / 2
    assert sorted(table.read().collect()) == [
        ("dna", n, "helix", "wall") for n in range(n_files)
    ]


def test_append_avoids_one_task_per_file(spark, feed, n_files, tmp_path):
    query = posts.start_training_table(
        spark, feed, ["the"], path := str(tmp_path / "table")
    )
    assert get_max_tasks_per_stage(spark, query) <= n_files / 2
    stored_df = posts.training_rows_table(spark, path).read().drop("batch")
    assert sorted(stored_df.collect()) == [
        ("dna", n, "helix", "wall") for n in range(n_files)
    ]


def test_only_large_or_compressed_exports_are_read_by_path(
    spark, tmp_path, monkeypatch
):
    (landing_dir := tmp_path / "landing").mkdir()
    # The posts, including their malformed bytes, are synthetic test data.
    exports = {
        "export_1_0.csv": b'"1","Helix","<p>Cell\r\nwall \xff</p>","dna"\r\n"2","Cut","off',
        "odd name.csv": b'\xef\xbb\xbf"3","A","B","c"\n"4","Caf\xc3\xa9","B","c"',
        "empty.csv": b"",
        "large [2].csv": b'"5","Helix","<p>Wall</p>","dna"\n' * 10,
        "packed.csv.gz": gzip.compress(b'"6","Helix","<p>Wall</p>","dna"\n'),
    }
    for name, content in exports.items():
        (landing_dir / name).write_bytes(content)
    files_read, actual = [], []

    def spy_read_csv_records(session, paths):
        files_read.extend(path.rsplit("/", 1)[1] for path in paths)
        return read_csv_records(session, paths)

    def collect_batch(batch_df, batch_id):
        actual.extend(batch_df.collect())

    monkeypatch.setattr(posts, "read_csv_records", spy_read_csv_records)
    monkeypatch.setattr(posts, "WHOLE_FILE_BYTES", 100)
    feed = Feed(str(landing_dir), str(tmp_path / "progress"))
    table = posts.training_rows_table(spark, str(tmp_path / "table"))
    posts.start_post_stream(spark, feed, collect_batch, table).awaitTermination()
    assert sorted(files_read) == [r"large \[2\].csv", "packed.csv.gz"]
    expected = parse_posts(
        read_csv_records(spark, str(landing_dir)), record_version()
    ).collect()
    assert sorted(actual) == sorted(expected)
    assert {row.post_id for row in actual} >= {1, 4, 5, 6}
