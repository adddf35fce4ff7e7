"""Physical plan tests that catch scalability problems small datasets would not reveal."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import rows, write_data_folder
from wiredesk.cli import query_catalog
from wiredesk.operators import groups
from wiredesk.operators.arrivals import split_by_period
from wiredesk.plans import keywords, publishers, timeline
from wiredesk.session import session_settings
from wiredesk.sources.tables import DataFolder

BATCH_MODULES = {module.__name__ for module in (keywords, publishers, timeline)}
BATCH_QUERIES = {
    name: query
    for name, query in query_catalog().items()
    if query.__module__ in BATCH_MODULES
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_batch_query_handles_empty_tables_and_avoids_unscalable_operators(
    spark, tmp_path, monkeypatch, plan_of, name
):
    plans = []
    original_checkpoint = DataFrame.checkpoint

    def capture_plan_and_checkpoint(df, **options):
        plans.append(plan_of(df))
        return original_checkpoint(df, **options)

    monkeypatch.setattr(DataFrame, "checkpoint", capture_plan_and_checkpoint)
    # Force every size check to fail, so any broadcast left in the plan must be missing a size check.
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = BATCH_QUERIES[name](spark, write_data_folder(tmp_path))
        plans.append(plan_of(result_df))
        assert len(rows(result_df)) == (8 if name == "watermark_delay_sweep" else 0)
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", "".join(plans))
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", "".join(plans))


def test_keyword_counts_use_column_pruning_and_per_task_top_k(
    spark, small_data, plan_of
):
    plan = plan_of(keywords.trending_keywords(spark, small_data))
    assert "ReadSchema: struct<headline:string>" in plan
    assert "TakeOrderedAndProject" in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [
        keywords.category_top_keywords,
        keywords.top_phrases,
        keywords.keyword_drilldown,
        publishers.story_first_reports,
    ],
)
def test_rankings_apply_group_limit_before_shuffle(spark, small_data, plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query(spark, small_data)))


def test_daily_load_scans_only_its_partition_with_unsorted_input(spark, awkward_data):
    daily_dfs = split_by_period(DataFolder(spark, awkward_data).events())
    scanned_rows = [
        rows(spark.read.parquet(*df.inputFiles()).select("ingest_time"))
        for df in daily_dfs
    ]
    assert [
        {ingest_time.day for (ingest_time,) in day_rows} for day_rows in scanned_rows
    ] == [{8}, {9}, {10}, {11}]
