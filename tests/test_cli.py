import csv

import pytest

from featureloom.cli import main
from featureloom.sources.click_log import accepted_rows, quarantined_rows
from featureloom.streaming.clicks import (
    category_rates_table,
    click_scores_table,
    ingested_lines_table,
)
from featureloom.streaming.posts import TagTable, training_rows_table
from tests.awkward_tables import EXPORT_HEADER, PASSENGER_HEADER, make_ad_line


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI job runner that resolves path options relative to ``tmp_path``."""

    def run_job(job, *extra_args, **paths):
        options = [
            f"--{name.replace('_', '-')}={tmp_path / path}"
            for name, path in paths.items()
        ]
        main([job, *options, *extra_args])

    (tmp_path / "in").mkdir()
    return run_job


def read_csv_rows(directory):
    lines = "".join(
        part.read_text() for part in sorted(directory.glob("*.csv"))
    ).splitlines()
    return list(csv.reader(lines))


def test_passenger_jobs(run, tmp_path):
    # Synthetic passenger data in which only the women survive.
    passengers = [
        '0,3,"A, Mr. B",male',
        '1,3,"C, Mrs. D",female',
        '1,1,"E, Miss. F",female',
    ]
    lines = [f"{n},{passengers[n % 3]},30,0,0,1,8,,S" for n in range(60)]
    (tmp_path / "labeled.csv").write_text("\n".join([PASSENGER_HEADER, *lines]))
    unlabeled = ['70,3,"G, Mr. H",male,,0,0,1,,,', '71,1,"I, Mrs. J",female,,0,0,1,,,']
    (tmp_path / "in/new.csv").write_text("\n".join(unlabeled))

    paths = {"labeled": "labeled.csv", "unlabeled": "in", "output": "a"}
    run("classify-passengers", "--folds=2", save_model="model", **paths)
    run("predict-passengers", model="model", unlabeled="in", output="b")
    run(
        "follow-passengers",
        model="model",
        landing="in",
        checkpoint="progress",
        output="c",
    )
    options = (
        "--classifier=decision_tree --feature-counts 1 --depths 1 2 --age-policy=mean"
    )
    run("classify-passengers", "--folds=2", *options.split(), **paths | {"output": "d"})
    for output in "abcd":
        assert sorted(read_csv_rows(tmp_path / output)) == [["70", "0"], ["71", "1"]]
    with pytest.raises(FileExistsError):
        run("classify-passengers", **paths)

    run("profile-passengers", labeled="labeled.csv", output="report")
    header, *report = read_csv_rows(tmp_path / "report")
    assert header[:2] == ["feature", "category"] and report == sorted(report)
    assert report[-2] == ["sex", "female", "40", "40", "1.0", "1.00", "1"]


def test_forum_jobs(spark, run, tmp_path):
    export_path = tmp_path / "in/export [1] 100%.csv"
    export_path.write_text(EXPORT_HEADER + '"1","The Cat","<p>a\ndog</p>","pets"\n')
    (tmp_path / "stop.txt").write_text("cat\n")
    run("prepare-tags", exports="in", output="a")
    run(
        "follow-exports",
        landing="in",
        checkpoint="progress",
        output="b",
        stop_words="stop.txt",
    )
    assert spark.read.parquet(str(tmp_path / "a/rows")).collect() == [
        ("pets", 1, "cat", "dog")
    ]
    stream_output = training_rows_table(spark, str(tmp_path / "b")).read().drop("batch")
    assert stream_output.collect() == [("pets", 1, "the", "a dog")]
    run("merge-exports", landing="in", checkpoint="merging", output="c")
    merged = TagTable(spark, str(tmp_path / "c"), []).read()
    assert merged.collect() == [("pets", 1, "cat", "dog")]


def test_ad_log_jobs(spark, run, tmp_path):
    lines = [
        f"{n}\t0\t{make_ad_line(str(n % 2), category=str(n % 2))}" for n in range(20)
    ]
    (tmp_path / "in/log.txt").write_text(
        "\n".join([*lines, "20\t0\tjunk", "no position"])
    )
    run("ingest-clicks", log="in", output="table")
    run("train-clicks", table="table", model="model")
    run("follow-clicks", landing="in", checkpoint="progress", output="followed")
    assert spark.read.parquet(str(tmp_path / "model/held_out_quality")).first().auc == 1
    stream_output = ingested_lines_table(spark, str(tmp_path / "followed")).read()
    assert accepted_rows(stream_output).count() == 20
    assert set(quarantined_rows(stream_output).collect()) == {
        (20, "bad_fields", "junk"),
        (None, "bad_position", "no position"),
    }

    run(
        "follow-click-scores",
        model="model",
        landing="in",
        checkpoint="scoring",
        output="scores",
    )
    assert click_scores_table(spark, str(tmp_path / "scores")).read().count() == 20
    run(
        "follow-click-rates",
        "--by=c1",
        landing="in",
        checkpoint="counting",
        output="rates",
    )
    rates = category_rates_table(spark, str(tmp_path / "rates")).read()
    assert sorted(rates.collect()) == [("0", 10, 0, 0.0, 18), ("1", 10, 10, 1.0, 19)]
