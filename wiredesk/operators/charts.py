"""Chart data: ranked bars, and series that are aligned to a common time axis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiredesk.functions.clock import clock_label, utc_date
from wiredesk.operators.groups import ranking_order, global_aggregate, top_k_per_group
from wiredesk.storage.scratch import materialize


def ranked_bars(
    counts: DataFrame, chart_keys: Sequence[str], label_col: str, value_col: str, k: int
) -> DataFrame:
    """Return one row per chart with its top ``k`` bars as the parallel arrays ``labels`` and ``data``."""
    bars = F.sort_array(F.collect_list(F.struct("rank", label_col, value_col)))
    return (
        top_k_per_group(counts, chart_keys, ranking_order(value_col, label_col), k)
        .groupBy(*chart_keys)
        .agg(bars[label_col].alias("labels"), bars[value_col].alias("data"))
    )


def _zero_fill_counts(window_starts: Column, points: Column) -> Column:
    """Return the counts of ``points`` in time order, filling in 0 for any missing ``window_starts``."""
    points = F.coalesce(points, F.array())
    gaps = F.transform(
        F.array_except(window_starts, points["window_start"]),
        lambda start: F.struct(
            start.alias("window_start"), F.lit(0).cast("bigint").alias("count")
        ),
    )
    return F.sort_array(F.concat(points, gaps))["count"]


def category_series(
    window_counts: DataFrame, chart_keys: Sequence[str] = ()
) -> DataFrame:
    """Align each chart's category series on the windows in which any category has a count.

    Each series is split into one row per UTC ``day``, which bounds row size regardless of the time range. Each row
    has the arrays ``starts``, ``labels`` and ``data``. Null categories are dropped, duplicate points are summed,
    and missing points are filled with 0.
    """
    daily_points = materialize(
        window_counts.filter(F.isnotnull("category"))
        .groupBy(*chart_keys, "category", "window_start")
        .agg(F.sum("count").alias("count"))
        .groupBy(*chart_keys, "category", utc_date("window_start").alias("day"))
        .agg(F.collect_list(F.struct("window_start", "count")).alias("points"))
    )
    axis = (
        daily_points.select(
            *chart_keys, "day", F.explode("points.window_start").alias("start")
        )
        .groupBy(*chart_keys, "day")
        .agg(F.sort_array(F.collect_set("start")).alias("starts"))
        .withColumn("labels", F.transform("starts", clock_label))
    )
    series = daily_points.select(*chart_keys, "category").distinct()
    if chart_keys:
        series = series.join(
            daily_points.groupBy(*chart_keys).agg(F.collect_set("day").alias("days")),
            list(chart_keys),
        )
    else:
        series = series.withColumn(
            "days", global_aggregate(daily_points, F.collect_set("day"))
        )
    return (
        series.select(*chart_keys, "category", F.explode("days").alias("day"))
        .join(axis, [*chart_keys, "day"])
        .join(daily_points, [*chart_keys, "category", "day"], "left")
        .withColumn("data", _zero_fill_counts(F.col("starts"), F.col("points")))
        .drop("points")
    )


def timeline_grid(window_counts: DataFrame) -> DataFrame:
    """Return all categories on a shared time axis in long format: one labelled row per window and category."""
    points = category_series(window_counts).select(
        "category", F.inline(F.arrays_zip("starts", "labels", "data"))
    )
    return points.select("starts", "labels", "category", "data").toDF(
        "window_start", "label", "category", "count"
    )


def daily_category_series(window_counts: DataFrame) -> DataFrame:
    """Build one line chart per day, with a series for each category present on that day."""
    charts = category_series(
        window_counts.withColumn("event_date", utc_date("window_start")), ["event_date"]
    )
    return charts.select("event_date", "category", "labels", "data")


def as_json(charts: DataFrame) -> DataFrame:
    """Replace the ``labels`` and ``data`` arrays with JSON strings that a charting library can use directly."""
    json_columns = {"labels_json": F.to_json("labels"), "data_json": F.to_json("data")}
    return charts.withColumns(json_columns).drop("labels", "data")


def dashboard_charts(
    sources: DataFrame,
    keywords: DataFrame,
    window_counts: DataFrame,
    top_sources: int = 10,
    top_keywords: int = 15,
) -> DataFrame:
    """Build the source, keyword and timeline charts for each ``run_id``.

    Returns one row per bar chart and one per day of each timeline series. ``first_pos`` is the 1-based position of
    the row's first point on its chart's axis.
    """

    def build_bar_chart(
        name: str, counts: DataFrame, label_col: str, value_col: str, k: int
    ) -> DataFrame:
        bars = ranked_bars(counts, ["run_id"], label_col, value_col, k)
        return bars.withColumns(
            {"chart": F.lit(name), "series": F.lit(None), "first_pos": F.lit(1)}
        )

    cumulative_window = Window.partitionBy("run_id", "category").orderBy("day")
    timeline = category_series(window_counts, ["run_id"]).select(
        "run_id",
        F.lit("timeline").alias("chart"),
        F.col("category").alias("series"),
        (F.sum(F.size("data")).over(cumulative_window) - F.size("data") + 1)
        .cast("int")
        .alias("first_pos"),
        "labels",
        "data",
    )
    source_bars = build_bar_chart(
        "sources", sources, "source", "headline_count", top_sources
    )
    keyword_bars = build_bar_chart("keywords", keywords, "word", "freq", top_keywords)
    return timeline.unionByName(source_bars).unionByName(keyword_bars)


def explode_chart_points(charts: DataFrame) -> DataFrame:
    """Explode the output of ``dashboard_charts`` to one row per point."""
    points = charts.select(
        "*", F.posexplode(F.arrays_zip("labels", "data")).alias("index", "point")
    )
    return points.select(
        "run_id",
        "chart",
        "series",
        (F.col("first_pos") + F.col("index")).alias("pos"),
        F.col("point.labels").alias("label"),
        F.col("point.data").alias("n"),
    )
