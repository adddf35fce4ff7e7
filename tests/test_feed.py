"""Tests for raw feed decoding, ingestion, validation, compaction and backfill. Malformed lines are synthetic."""

import datetime
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import awkward_feed
from tests.support import (
    Inbox,
    assert_same_rows,
    make_timestamp,
    delete_last_commits,
    make_df,
    rows,
)
from wiredesk import schemas
from wiredesk.jobs.backfill import backfill, backfilled_table
from wiredesk.jobs.compaction import CompactionMismatchError, compact
from wiredesk.jobs.validation import InvalidFeed, classify_lines, validate
from wiredesk.operators.drift import schema_drift
from wiredesk.sources.feed import (
    CompactedFeed,
    FeedFolder,
    decode,
    encode,
    record_lines,
)
from wiredesk.streaming.records import start_ingest
from wiredesk.streaming.runtime import CATCH_UP

LINES_SCHEMA = "file_id bigint, line_no int, line string, ingest_time timestamp"


def line(**fields) -> str:
    record = dict(
        id="a",
        timestamp="2024-01-01T10:00:00Z",
        source="s",
        category="c",
        headline="h",
        url="u",
    )
    return json.dumps(record | fields)


def lines(spark, texts, day=1):
    return make_df(
        spark,
        [
            (1, line_no, text, make_timestamp("12:00", day))
            for line_no, text in enumerate(texts, start=1)
        ],
        LINES_SCHEMA,
    )


def test_decode_parses_iso_and_epoch_timestamps(spark):
    cases = [
        ("2024-01-01T10:00:00Z", make_timestamp("10:00")),
        ("2024-01-01T13:00:30+03:00", make_timestamp("10:00:30")),
        ("2024-01-01T04:30:00-0530", make_timestamp("10:00")),
        ("2024-01-01T10:00:00.123456", make_timestamp("10:00:00.123456")),
        ("2024-01-01T11:00+01", make_timestamp("10:00")),
        ("2024-01-01", make_timestamp("00:00")),
        ("20240101T100000Z", make_timestamp("10:00")),
        ("20240101T1130+0130", make_timestamp("10:00")),
        ("2024-01-01T10:00:00,5Z", make_timestamp("10:00:00.5")),
        ("2024-01-01T10", make_timestamp("10:00")),
        ("2024-01-01 10:00:00", None),
        ("2024-0101", None),
        (0, datetime.datetime(1970, 1, 1)),
        (1704103200, make_timestamp("10:00")),
        *[
            (invalid, None)
            for invalid in (
                "1704103200",
                1704103200.0,
                10**18,
                True,
                {},
                "",
                "now",
                "2024",
                "01/01/2024 10:00",
            )
        ],
        ("2024-13-01T10:00:00Z", None),
    ]
    decoded_df = decode(
        lines(spark, [line(timestamp=raw_timestamp) for raw_timestamp, _ in cases])
    )
    assert rows(decoded_df.select("timestamp", "source")) == [
        (expected, "s") for _, expected in cases
    ]


def test_integer_timestamps_are_valid_and_null_when_out_of_range(spark):
    cases = {
        1743062400000: 1743062400000,
        -(10**12): -(10**12),
        10**18: None,
        10**25: None,
    }
    classified_df = classify_lines(
        lines(spark, [line(timestamp=raw_timestamp) for raw_timestamp in cases])
    )
    assert rows(classified_df.select("status", F.unix_seconds("timestamp"))) == [
        ("ok", expected) for expected in cases.values()
    ]


def test_schema_drift_reports_raw_field_names_and_types(spark):
    day1_lines = [
        '{"id": "4", "id": 4, "x\\"y": {"url": 1, "url": 2}, "url": null}',
        '{"id": 1e3} junk',
        "[]",
    ]
    day2_lines = [
        '{"id": 5.5, "\\u0078\\"y": "true", "url": false}',
        '{"id": [], "url": "{"}',
    ]
    lines_df = (
        lines(spark, day1_lines)
        .union(lines(spark, day2_lines, day=2))
        .withColumnRenamed("line_no", "line_id")
    )
    drift_df = schema_drift(lines_df).filter(
        "field NOT IN ('timestamp', 'source', 'category')"
    )
    expected = [
        (1, "id", "number", True, 1, 1, 1.0, True),
        (1, 'x"y', "object", False, 1, 1, 1.0, True),
        (1, "url", "null", True, 1, 1, 1.0, True),
        (1, "headline", "missing", True, 1, 1, 1.0, True),
        (2, "id", "number", True, 1, 1, 0.5, False),
        (2, "id", "array", True, 1, 2, 0.5, True),
        (2, 'x"y', "string", False, 1, 1, 0.5, True),
        (2, "url", "boolean", True, 1, 1, 0.5, True),
        (2, "url", "string", True, 1, 2, 0.5, True),
        (2, "headline", "missing", True, 2, 1, 1.0, False),
    ]
    assert_same_rows(drift_df.withColumn("ingest_date", F.day("ingest_date")), expected)


def test_decode_converts_non_string_values_to_json_text(spark):
    decoded_df = decode(
        lines(
            spark,
            [line(id=4, source={"a": [1]}, category=True, headline=' é\t"', extra=1)],
        )
    )
    assert rows(decoded_df) == [
        (
            "4",
            make_timestamp("10:00"),
            '{"a":[1]}',
            "true",
            ' é\t"',
            "u",
            make_timestamp("12:00"),
        )
    ]


@pytest.mark.parametrize("on_malformed", ["keep", "drop"])
def test_column_pruning_preserves_values_and_malformed_line_detection(
    spark, on_malformed
):
    urls = [
        '"\\x"',
        '"\\u12"',
        '"a\tb"',
        '"open',
        "01",
        "NaN",
        "[1,]",
        '{"source": "inner"}',
        "1e999",
        '"fine"',
    ]
    lines_df = lines(
        spark, [line(), "oops", *[f'{{"source": "s", "url": {url}}}' for url in urls]]
    )
    pruned_df = decode(lines_df, on_malformed, ["source"])
    assert pruned_df.columns == ["id", "timestamp", "source", "ingest_time"]
    assert rows(pruned_df) == rows(
        decode(lines_df, on_malformed).select(pruned_df.columns)
    )


def test_duplicate_keys_in_timestamp_do_not_affect_other_fields(spark):
    decoded_df = decode(
        lines(spark, ['{"timestamp": {"a": 1, "a": 2}, "source": "s"}'])
    )
    assert rows(decoded_df.select("timestamp", "source")) == [(None, "s")]


def test_decode_keeps_drops_or_fails_on_malformed_lines(spark):
    lines_df = lines(spark, [line(timestamp="soon"), "", "oops"])
    assert (decode(lines_df).count(), decode(lines_df, "drop").count()) == (2, 1)
    assert decode(lines_df.filter("line_no < 3"), "fail").count() == 1
    with pytest.raises(Exception, match="malformed feed line: oops"):
        decode(lines_df, "fail").count()


def test_classify_lines_reports_first_validation_error(spark):
    cases = {
        line(): "ok",
        line(id=7, source="", extra=None): "ok",
        f"  {line()}\t": "ok",
        " \t": "blank",
        line()[:-1]: "malformed",
        line() + line(): "malformed",
        f"{line()},{line()}": "malformed",
        f"{line()}]": "malformed",
        "{'id': 'a'}": "malformed",
        "17": "malformed",
        line(headline="café").replace("00e9", "00"): "malformed",
        line(timestamp="", url=None): "bad_timestamp",
        line(timestamp=None): "incomplete",
        "{}": "incomplete",
    }
    assert (
        dict(rows(classify_lines(lines(spark, cases)).select("line", "status")))
        == cases
    )


def test_records_round_trip_through_feed_folder(spark, output):
    records_df = make_df(spark, awkward_feed.headlines(), schemas.HEADLINES)
    assert_same_rows(
        decode(record_lines(encode(records_df), output).lines(spark)), rows(records_df)
    )


def test_ingest_reads_five_files_per_batch_and_resumes_after_crash(
    spark, tmp_path, output
):
    inbox = Inbox(tmp_path)
    for record_id in range(7):
        inbox.add_lines(line(id=record_id))
    first_run = start_ingest(spark, FeedFolder(inbox.path), output, trigger=CATCH_UP)
    first_run.wait()
    assert [progress.numInputRows for progress in first_run.query.recentProgress] == [
        5,
        2,
    ]

    delete_last_commits(output)
    inbox.add_lines(line(id=7), "", "not json")
    ingested_df = start_ingest(
        spark, FeedFolder(inbox.path), output, trigger=CATCH_UP
    ).wait()
    assert_same_rows(
        ingested_df.select("id"),
        [(str(record_id),) for record_id in range(8)] + [(None,)],
    )


def test_missing_timestamp_falls_back_to_processing_time_or_given_column(
    spark, tmp_path, output
):
    inbox = Inbox(tmp_path)
    inbox.add_lines(line(timestamp=None), landed=make_timestamp("11:00"))
    feed = FeedFolder(inbox.path)
    start_time = datetime.datetime.now(datetime.UTC).replace(tzinfo=None, microsecond=0)
    processing_time_df = start_ingest(
        spark, feed, f"{output}/live", trigger=CATCH_UP
    ).wait()
    ingest_time_df = start_ingest(
        spark, feed, f"{output}/landed", fallback=F.col("ingest_time"), trigger=CATCH_UP
    ).wait()
    assert rows(processing_time_df.select("event_time"))[0][0] >= start_time
    assert rows(ingest_time_df.select("event_time")) == [(make_timestamp("11:00"),)]


def test_validation_stores_valid_lines_and_quarantines_invalid_lines(spark, output):
    validate(lines(spark, [line(id="of an earlier run"), "earlier junk"]), output)
    tables = validate(
        lines(spark, [line(), "oops", "", line(url=None), line(timestamp="soon")]),
        output,
    )
    records_df = spark.read.parquet(
        f"{output}/records", recursiveFileLookup=True
    ).select("line_no", "timestamp", "url")
    assert_same_rows(
        records_df,
        [(1, make_timestamp("10:00"), "u"), (4, make_timestamp("10:00"), None)],
    )
    assert_same_rows(
        tables["quarantine"].read().select("file_id", "line_no", "line", "status"),
        [(1, 2, "oops", "malformed"), (1, 5, line(timestamp="soon"), "bad_timestamp")],
    )


def test_strict_validation_fails_and_writes_nothing(spark, output):
    with pytest.raises(InvalidFeed, match="'line_no': 2"):
        validate(lines(spark, [line(), "oops"]), output, strict=True)
    assert not Path(output).exists()
    assert (
        validate(lines(spark, [line(), "{}", ""]), output, strict=True)["records"]
        .read()
        .count()
        == 2
    )


def read_compacted_lines(output) -> dict[int, list[str]]:
    def read_partition(folder):
        return b"".join(
            file.read_bytes() for file in Path(folder).glob("part-*")
        ).decode()

    return {
        int(folder.name[-2:]): sorted(read_partition(folder).split("\n")[:-1])
        for folder in Path(output).glob("[!_]*")
    }


def test_compaction_preserves_lines_and_overwrites_only_affected_partitions(
    spark, output
):
    manifest_df = compact(
        lines(spark, [" é\r", "x", "x", " "]).union(lines(spark, ["old"], day=2)),
        output,
    )
    assert_same_rows(
        manifest_df,
        [
            (make_timestamp("00:00").date(), 1, 1, 3, 6),
            (make_timestamp("00:00", 2).date(), 1, 0, 1, 3),
        ],
    )
    compact(lines(spark, ["old", "new"], day=2), output)
    assert read_compacted_lines(output) == {1: [" é\r", "x", "x"], 2: ["new", "old"]}
    assert FeedFolder(output).lines(spark).count() == 5
    compact(lines(spark, [" "], day=2), output)
    assert read_compacted_lines(output)[2] == []


def test_compacting_only_blank_lines_reports_zero_output_in_manifest(spark, output):
    assert rows(compact(lines(spark, ["", " "]), output)) == [
        (make_timestamp("00:00").date(), 1, 2, 0, 0)
    ]


def test_compaction_does_not_publish_when_output_differs_from_input(spark, output):
    compact(lines(spark, ["good"]), output)
    with pytest.raises(CompactionMismatchError, match="2024-01-01"):
        compact(lines(spark, ["not\none line"]), output)
    assert read_compacted_lines(output) == {1: ["good"]}


def test_backfill_overwrites_previous_run_and_reads_compacted_files(
    spark, tmp_path, output
):
    inbox = Inbox(tmp_path)
    inbox.add_lines(line(headline="URGENT ferry ferry"), "broken")
    feed = FeedFolder(inbox.path)
    date = make_timestamp("00:00").date()
    assert rows(backfill(spark, feed, output)) == [(date, 2, 1, 2, 2, 1)]

    inbox.add_lines(line(source="t", headline="ferry"))
    compact(
        feed.lines(spark).withColumnRenamed("file_path", "file_id"),
        f"{output}-compacted",
    )
    assert rows(backfill(spark, CompactedFeed(f"{output}-compacted"), output)) == [
        (date, 3, 2, 2, 3, 1)
    ]
    assert rows(backfilled_table(spark, output, "keyword_counts").read()) == [
        (date, "ferry", 3)
    ]
    assert rows(
        spark.read.parquet(f"{output}/keyword_counts", recursiveFileLookup=True)
    ) == [(date, "ferry", 3)]
