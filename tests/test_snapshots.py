"""Tests for CSV snapshots and the dashboard built from them."""

import json
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_df,
    rows,
    write_data_folder,
)
from wiredesk.jobs.dashboard import build_dashboard
from wiredesk.operators.timeline import pivot
from wiredesk.plans.archive import snapshot_audit
from wiredesk.sources.snapshots import Snapshot, SnapshotArchive, SnapshotFolder
from wiredesk.storage.folders import Folder

SOURCE_COUNTS_SCHEMA = "source string, headline_count bigint"


def test_special_character_labels_round_trip_through_snapshot(spark, output):
    labels = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('a ,"\\\n\r#é', repeat=length)
    ]
    counts = [
        (label, 1) for label in [*labels, "null", "NaN", "source", "\t", "🚨", None]
    ]
    snapshot = Snapshot(spark, output, "by_source")
    snapshot.publish(make_df(spark, [*counts, ("", 2)], SOURCE_COUNTS_SCHEMA))
    assert_same_rows(snapshot.read(), [*counts, (None, 2)])


def test_publish_overwrites_snapshot_unless_result_is_empty(spark, output):
    snapshot = Snapshot(spark, output, "by_source")
    assert snapshot.publish(make_df(spark, [("old", 1)], SOURCE_COUNTS_SCHEMA))
    assert snapshot.publish(make_df(spark, [("new", 2)], SOURCE_COUNTS_SCHEMA))
    assert not snapshot.publish(make_df(spark, [], SOURCE_COUNTS_SCHEMA))
    assert rows(Snapshot(spark, output, "by_source").read()) == [("new", 2)]
    files = Path(output, "by_source").glob("part-*.csv")
    assert [file.read_text() for file in files] == ["source,headline_count\nnew,2\n"]


def read_csv_rows(spark, output) -> list[tuple]:
    return rows(
        spark.read.csv(
            f"{output}/by_source",
            SOURCE_COUNTS_SCHEMA,
            header=True,
            recursiveFileLookup=True,
        )
    )


def test_publish_archives_previous_run_and_deletes_only_own_files(spark, output):
    Snapshot(spark, output, "by_source").publish(
        make_df(spark, [("first", 1), ("run", 1)], SOURCE_COUNTS_SCHEMA).repartition(2)
    )
    second_run = Snapshot(spark, output, "by_source")
    for count in (2, 3):
        second_run.publish(make_df(spark, [("second", count)], SOURCE_COUNTS_SCHEMA))
        assert read_csv_rows(spark, output) == [("second", count)]
    unrelated_file = Path(output, "by_source", "notes.csv")
    unrelated_file.write_text("mine")
    second_run.publish(make_df(spark, [("second", 4)], SOURCE_COUNTS_SCHEMA))
    lines = {
        line
        for file in Path(output).rglob("*.csv")
        for line in file.read_text().splitlines()
    }
    assert (
        lines == {"source,headline_count", "first,1", "run,1", "second,4", "mine"}
        and unrelated_file.exists()
    )


def test_failed_write_or_rename_preserves_previous_snapshot(spark, output, monkeypatch):
    snapshot = Snapshot(spark, output, "by_source")
    original_move = Folder.move_path
    snapshot.publish(make_df(spark, [("old", 1)], SOURCE_COUNTS_SCHEMA))
    new_df = make_df(spark, [("new", 2)], SOURCE_COUNTS_SCHEMA)
    with pytest.raises(Exception, match="made-up failure"):
        snapshot.publish(
            new_df.repartition(1).withColumn(
                "source", F.raise_error("made-up failure").cast("string")
            )
        )

    def fail_on_staged_move(folder, source, target):
        if "_staged" in source:
            raise OSError("made-up failure")
        original_move(folder, source, target)

    monkeypatch.setattr(Folder, "move_path", fail_on_staged_move)
    with pytest.raises(OSError, match="made-up failure"):
        snapshot.publish(new_df)
    assert read_csv_rows(spark, output) == [("old", 1)]


def test_dashboard_retries_when_snapshot_is_replaced_during_read(
    spark, output, monkeypatch
):
    snapshot = Snapshot(spark, output, "by_source")
    original_read = Snapshot.read
    pending_counts = [2]
    snapshot.publish(make_df(spark, [("wire", 1)], SOURCE_COUNTS_SCHEMA))

    def read_with_concurrent_publish(reader):
        snapshot_df = original_read(reader)
        if pending_counts:
            snapshot.publish(
                make_df(spark, [("wire", pending_counts.pop())], SOURCE_COUNTS_SCHEMA)
            )
        return snapshot_df

    monkeypatch.setattr(Snapshot, "read", read_with_concurrent_publish)
    assert rows(
        build_dashboard(
            SnapshotFolder(spark, output), f"{output}/charts"
        ).points.select("n")
    ) == [(2,)]


def test_dashboard_reports_all_empty_runs(spark, tmp_path, output, caplog):
    lines = [
        (
            run_id,
            run_id,
            "by_source",
            "part-0.csv",
            make_timestamp("10:00"),
            1,
            "source,headline_count",
        )
        for run_id in range(150)
    ]
    archive = SnapshotArchive(
        spark,
        f"{write_data_folder(tmp_path, snapshot_lines=lines)}/snapshot_lines.parquet",
    )
    build_dashboard(archive, f"{output}/charts", f"{output}/empty")
    assert_same_rows(
        spark.read.parquet(f"{output}/empty"), [(run_id,) for run_id in range(150)]
    )
    logged_run_ids = [
        run_id
        for record in caplog.records
        if "No snapshot data" in record.msg
        for run_id in record.args[0]
    ]
    assert sorted(logged_run_ids) == list(range(150))


def test_missing_or_empty_folder_produces_no_rows_or_dashboard(spark, output):
    Path(output, "by_window").mkdir(parents=True)
    assert Snapshot(spark, output, "by_source").read().dtypes == [
        ("source", "string"),
        ("headline_count", "bigint"),
    ]
    dashboard = build_dashboard(SnapshotFolder(spark, output), f"{output}/dashboard")
    assert (rows(dashboard.points), rows(dashboard.empty_runs), dashboard.path) == (
        [],
        [(0,)],
        None,
    )
    assert not Path(output, "dashboard").exists()


def test_snapshot_files_and_archive_produce_same_dashboard(
    spark, awkward_data, tmp_path, output, caplog
):
    archive = SnapshotArchive(spark, f"{awkward_data}/snapshot_lines.parquet")
    for row in archive.lines().filter("run_id = 1").orderBy("line_id").collect():
        (tmp_path / row.folder).mkdir(exist_ok=True)
        with open(tmp_path / row.folder / row.file_name, "a") as file:
            print(row.line, file=file)

    archive_dashboard = build_dashboard(archive, output)
    file_dashboard = build_dashboard(
        SnapshotFolder(spark, str(tmp_path), run_id=1), f"{output}-files"
    )
    assert_same_rows(
        file_dashboard.points, rows(archive_dashboard.points.filter("run_id = 1"))
    )

    assert_same_rows(archive_dashboard.empty_runs, [(3,), (4,)])
    assert "[3, 4]" in caplog.text
    charts = [
        json.loads(text)
        for file in Path(archive_dashboard.path).glob("part-*")
        for text in file.read_text().splitlines()
    ]
    assert {chart["run_id"] for chart in charts} == {1, 2}
    civic_pages = [
        chart
        for chart in charts
        if (chart["run_id"], chart.get("series")) == (1, "civic")
    ]
    assert [
        (page["first_pos"], page["labels"], page["data"]) for page in civic_pages
    ] == [
        (1, ["10:00"], [5]),
        (2, ["00:00", "10:00"], [0, 7]),
    ]


def test_audit_counts_skipped_files_and_lines(spark, awkward_data):
    audit_rows = rows(snapshot_audit(spark, awkward_data))
    assert len(audit_rows) == 4 * 3
    expected = [
        (1, "by_source", 1, 1, 16, 3),
        (1, "trending_keywords", 1, 0, 4, 1),
        (1, "by_window", 2, 0, 6, 2),
        (2, "by_window", 1, 0, 2, 0),
        (3, "by_source", 1, 0, 0, 0),
        (4, "by_window", 0, 1, 0, 0),
    ]
    assert_same_rows([row for row in audit_rows if any(row[2:])], expected)


def test_pivot_defaults_to_all_categories_in_sorted_order(spark):
    window_counts = [
        (make_timestamp("10:00", day=2), "b.c", 1),
        (make_timestamp("10:00"), "a", 2),
        (make_timestamp("10:00"), "a", 3),
        (make_timestamp("10:00"), "A", 4),
        (make_timestamp("10:00"), None, 5),
        (make_timestamp("10:01"), None, 1),
    ]
    pivoted_df = pivot(
        make_df(
            spark,
            window_counts,
            "window_start timestamp, category string, count bigint",
        )
    )
    assert pivoted_df.columns == ["window_start", "A", "a", "b.c"]
    assert rows(pivoted_df) == [
        (make_timestamp("10:00"), 4, 5, 0),
        (make_timestamp("10:00", day=2), 0, 0, 1),
    ]
