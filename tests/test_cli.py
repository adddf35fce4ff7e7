import json
import os
import signal
import threading
import time
from pathlib import Path

import pytest

from tests.support import Inbox
from wiredesk.cli import main


@pytest.fixture
def feed(tmp_path):
    inbox = Inbox(tmp_path)
    record = {
        "id": "a",
        "source": "wire",
        "category": "civic",
        "headline": "Ferry strike",
        "url": "u",
    }
    inbox.add_lines(
        *[
            json.dumps(record | {"timestamp": f"2024-01-01T10:0{minute}:00Z"})
            for minute in (0, 5)
        ]
    )
    return inbox


def test_monitor_writes_chart_data_on_completion(spark, feed, output, capsys):
    main(["monitor", feed.path, output, "--backlog"], spark)
    charts_dir = Path(capsys.readouterr().out.split("Chart data is in ")[1].strip())
    charts = [
        json.loads(line)
        for file in charts_dir.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert {chart["chart"]: (chart["labels"], chart["data"]) for chart in charts} == {
        "sources": (["wire"], [2]),
        "keywords": (["ferry", "strike"], [2, 2]),
        "timeline": (["10:00"], [1]),
    }


def test_live_monitor_shuts_down_gracefully_on_sigint(spark, feed, output, capsys):
    def interrupt_after_first_snapshot():
        deadline = time.monotonic() + 180
        while (
            not any(Path(output).glob("by_source/part-*.csv"))
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGINT)

    threading.Thread(target=interrupt_after_first_snapshot, daemon=True).start()
    main(["monitor", feed.path, output], spark)
    assert "Chart data is in" in capsys.readouterr().out
    assert not spark.streams.active


def test_dashboard_reports_missing_snapshots(spark, output, capsys):
    main(["dashboard", output, f"{output}/charts"], spark)
    assert "no snapshot data" in capsys.readouterr().out


def test_ingest_processes_each_file_once(spark, feed, output, capsys):
    main(["ingest", feed.path, output], spark)
    feed.add_lines("{}")
    main(["ingest", feed.path, output], spark)
    assert capsys.readouterr().out.splitlines() == [
        "The table holds 2 records.",
        "The table holds 3 records.",
    ]


def test_compact_then_backfill(spark, feed, output, capsys):
    main(["compact", feed.path, f"{output}/compacted"], spark)
    main(["backfill", f"{output}/compacted", f"{output}/tables", "--compacted"], spark)
    assert "|2024-01-01|2|1|2|4|0|" in capsys.readouterr().out.replace(" ", "")


def test_strict_validation_reports_invalid_line(spark, feed, output):
    feed.add_lines("", "made-up junk")
    with pytest.raises(SystemExit, match="file-2.*'line_no': 2"):
        main(["validate", feed.path, output, "--strict"], spark)


def test_query_writes_parquet_output(spark, small_data, output):
    main(["query", "trending_keywords", small_data, "--output", output], spark)
    assert spark.read.parquet(output).count() == 30
