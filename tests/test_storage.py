"""Tests for versioned tables, the history stores built on them, and the shared scratch folder."""

import datetime
import re
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    make_df,
    rows,
    read_headlines,
)
from wiredesk.functions.clock import WEEK, utc_date
from wiredesk.jobs.history import ArticleStore, MinuteHistory, SnapshotHistory
from wiredesk.jobs.retention import RetainedHeadlines
from wiredesk.operators.arrivals import split_by_arrival_date, split_by_period
from wiredesk.sources.tables import DataFolder
from wiredesk.storage import versions
from wiredesk.storage.scratch import scratch_tables, shared_root
from wiredesk.storage.tables import DatePartitionedTable, Table
from wiredesk.storage.versions import COMMIT_MARKER

COUNTS_SCHEMA = "word string, n bigint"


def max_per_key(key):
    return lambda df: df.groupBy(key).agg(F.max("n").alias("n"))


def version_folders(path) -> list[Path]:
    return sorted(Path(path).glob("v*"))


def test_versioned_write_is_idempotent(spark, output):
    for version, word in [(0, "a"), (1, "b"), (1, "replayed")]:
        Table(spark, output, COUNTS_SCHEMA).add(
            make_df(spark, [(word, 1)], COUNTS_SCHEMA), version
        )
    assert_same_rows(Table(spark, output, COUNTS_SCHEMA).read(), [("a", 1), ("b", 1)])
    with pytest.raises(ValueError, match="is at version 1"):
        Table(spark, output, COUNTS_SCHEMA).add(
            make_df(spark, [("from a lost checkpoint", 1)], COUNTS_SCHEMA), 0
        )


def test_parts_are_merged_on_read_and_compacted_above_max_parts(spark, output):
    table = Table(
        spark, output, COUNTS_SCHEMA, max_per_key("word"), max_parts=2, grace_seconds=0
    )
    for n in range(1, 5):
        table.add(make_df(spark, [("always", n), (f"w{n}", 1)], COUNTS_SCHEMA))
        assert_same_rows(
            table.read(), [("always", n)] + [(f"w{i}", 1) for i in range(1, n + 1)]
        )
        assert len(version_folders(output)) <= 2


def test_part_count_stays_bounded_across_appends(spark, output, monkeypatch):
    monkeypatch.setattr(versions, "MAX_REPLACED", 3)
    table = Table(spark, output, COUNTS_SCHEMA, max_parts=6)
    for batch_id in range(40):
        table.add(make_df(spark, [("word", batch_id)], COUNTS_SCHEMA), batch_id)
        assert len(table.parts()) <= 7 and len(version_folders(output)) <= 10
    assert_same_rows(
        Table(spark, output, COUNTS_SCHEMA).read(),
        [("word", batch_id) for batch_id in range(40)],
    )


def test_small_upserts_do_not_rewrite_base_part_and_lookups_use_predicate_pushdown(
    spark, output
):
    table = Table(
        spark, output, COUNTS_SCHEMA, max_per_key("word"), grace_seconds=0, key="word"
    )
    table.add(
        spark.range(200_000, numPartitions=1).selectExpr(
            "md5(string(id)) AS word", "id AS n"
        )
    )
    [base_part] = table.parts()
    for n in range(40):
        table.add(make_df(spark, [("ferry", n)], COUNTS_SCHEMA))
    assert table.parts()[0] == base_part and len(version_folders(output)) <= 17
    assert table.read().count() == 200_001

    keys_df = make_df(spark, [("ferry",), ("unknown",)], "word string").union(
        table.scan([base_part]).filter("n < 20").drop("n")
    )
    matched_df = table.look_up(keys_df)
    assert sorted(n for _, n in rows(matched_df)) == [*range(20), 39]
    assert re.search(
        r"PushedFilters: \[In\(word", matched_df._jdf.queryExecution().toString()
    )


def test_expired_records_are_purged_from_files_despite_interrupted_loads(
    spark, awkward_data, output, monkeypatch
):
    def simulate_crash(*args):
        raise OSError("made-up crash")

    events_by_date = split_by_arrival_date(DataFolder(spark, awkward_data).events())
    for index, (date, events_df) in enumerate(events_by_date.items()):
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="made-up crash"
        ):
            store = RetainedHeadlines(spark, output)
            patch.setattr(
                *[(store._records, "swap"), (store._finished, "write_text")][index % 2],
                simulate_crash,
            )
            store.load(date, events_df)
        with pytest.raises(ValueError, match="was interrupted"):
            RetainedHeadlines(spark, output).load(
                date + datetime.timedelta(days=1), events_df
            )
        RetainedHeadlines(spark, output).load(date, events_df)
    for date, events_df in events_by_date.items():
        RetainedHeadlines(spark, output).load(date, events_df)

    assert_matches_sql(
        RetainedHeadlines(spark, output).census(), "headline_retention", awkward_data
    )
    retained_rows = [
        row
        for row in read_headlines(awkward_data)
        if (max(events_by_date) - row["event_time"].date()).days < 3
    ]
    stored_df = spark.read.parquet(
        *map(str, Path(output, "records").rglob("*.parquet"))
    )
    assert_same_rows(
        stored_df,
        [tuple(row[name] for name in stored_df.columns) for row in retained_rows],
    )


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, output):
    table = Table(spark, output, COUNTS_SCHEMA)
    table.replace(make_df(spark, [("kept", 1)], COUNTS_SCHEMA))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            spark.range(1).select(
                F.raise_error("made-up failure").cast("string").alias("word"), "id"
            )
        )
    table.replace(make_df(spark, [("unfinished", 1)], COUNTS_SCHEMA))
    (version_folders(output)[-1] / COMMIT_MARKER).unlink()
    assert rows(Table(spark, output, COUNTS_SCHEMA).read()) == [("kept", 1)]


def test_writer_deletes_only_own_versions_after_grace_period(spark, output):
    counts_df = make_df(spark, [("a", 1)], COUNTS_SCHEMA)
    first_writer = Table(spark, output, COUNTS_SCHEMA)
    first_writer.replace(counts_df)
    first_writer.replace(counts_df)
    second_writer = Table(spark, output, COUNTS_SCHEMA, grace_seconds=0)
    second_writer.replace(counts_df)
    second_writer.replace(counts_df)
    assert [version.number for version in second_writer.versions.committed()] == [
        0,
        1,
        3,
    ]


def test_upsert_rewrites_only_affected_partitions(spark, output):
    schema = "time timestamp, n bigint"
    table = DatePartitionedTable(
        spark, output, schema, utc_date("time"), max_per_key("time"), grace_seconds=0
    )
    table.upsert(
        make_df(
            spark,
            [
                (make_timestamp("10:00"), 1),
                (make_timestamp("10:00", 2), 1),
                (make_timestamp("11:00", 2), 1),
            ],
            schema,
        )
    )
    first_partition_path = table.folders.paths()[datetime.date(2024, 1, 1)]
    table.upsert(make_df(spark, [(make_timestamp("10:00", 2), 4)], schema))
    table.upsert(make_df(spark, [(make_timestamp("10:00", 2), 5)], schema))
    assert_same_rows(
        table.read(),
        [
            (make_timestamp("10:00"), 1),
            (make_timestamp("10:00", 2), 5),
            (make_timestamp("11:00", 2), 1),
        ],
    )
    assert table.folders.paths()[datetime.date(2024, 1, 1)] == first_partition_path
    assert len(version_folders(output)) == 2


def daily_loads(spark, folder):
    return split_by_period(DataFolder(spark, folder).events())


def weekly_snapshots(spark, folder):
    return split_by_period(
        DataFolder(spark, folder).snapshots().lines(), "written_at", WEEK
    )


@pytest.mark.parametrize(
    "history, cut, statement",
    [
        (MinuteHistory, daily_loads, "window_history_merge"),
        (ArticleStore, daily_loads, "headline_upsert"),
        (SnapshotHistory, weekly_snapshots, "snapshot_history_merge"),
    ],
)
def test_history_handles_out_of_order_interrupted_and_repeated_loads(
    spark, awkward_data, output, history, cut, statement
):
    latest_batch, *earlier_batches = reversed(cut(spark, awkward_data))
    history(spark, output).load(latest_batch)
    (version_folders(output)[-1] / COMMIT_MARKER).unlink()
    for batch in [latest_batch, *earlier_batches, latest_batch]:
        history(spark, output).load(batch)
    assert_matches_sql(history(spark, output).read(), statement, awkward_data)


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    with scratch_tables(spark) as materialize:
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(urlparse(shared_root(spark)).path)
    assert not file.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(mock_spark)
