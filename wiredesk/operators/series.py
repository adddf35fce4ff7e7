"""Helpers for time series whose periods are indexed by ``clock.period_index``.

Inputs have one row per key and period. Periods are bucketed into blocks, so each window partition is limited to
one block of one key, regardless of the length of the history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiredesk.functions.clock import period_index
from wiredesk.operators.groups import global_aggregate

PERIODS_PER_BLOCK = 2048


def _block(period: Column) -> Column:
    return F.floor(period / PERIODS_PER_BLOCK)


def arrival_period_bounds(events: DataFrame, seconds: int) -> tuple[Column, Column]:
    """Return the period indices of the earliest and latest ingest times."""
    first, last = (
        global_aggregate(events, period_index(agg_fn("ingest_time"), seconds))
        for agg_fn in (F.min, F.max)
    )
    return first, last


def expand_periods(
    keys_df: DataFrame, first: Column, last: Column, name: str
) -> DataFrame:
    """Explode each row into one row per period from ``first`` to ``last`` inclusive, indexed in column ``name``."""
    blocks = (
        keys_df.withColumns({"_first": first, "_last": last})
        .withColumn(
            "_start", F.explode(F.sequence("_first", "_last", F.lit(PERIODS_PER_BLOCK)))
        )
        .repartition(*keys_df.columns, "_start")
    )
    periods = F.sequence(
        "_start", F.least(F.col("_start") + PERIODS_PER_BLOCK - 1, "_last")
    )
    return blocks.select(*keys_df.columns, F.explode(periods).alias(name))


def with_prior_sums(
    df: DataFrame, keys: Sequence[str], period_col: str, lookback: int, **values: Column
) -> DataFrame:
    """Add rolling sums of ``values`` over the ``lookback`` periods before each row. Missing periods count as 0.

    Rows near the end of a block are replicated into the next, where they contribute to sums but are not returned.
    """
    row_block = _block(F.col(period_col))
    replicated = df.withColumn(
        "_block", F.explode(F.sequence(row_block, _block(F.col(period_col) + lookback)))
    )
    window = Window.partitionBy(*keys, "_block").orderBy(period_col)

    # Subtract cumulative sums: Spark recomputes a sliding frame for every row but updates a growing one incrementally.
    def cumulative_sum(value: Column, offset: int) -> Column:
        return F.zeroifnull(
            F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, offset))
        )

    sums = {
        name: cumulative_sum(value, -1) - cumulative_sum(value, -1 - lookback)
        for name, value in values.items()
    }
    return (
        replicated.withColumns(sums).filter(F.col("_block") == row_block).drop("_block")
    )


def with_running_max(
    df: DataFrame, period_col: str, value_col: str, name: str
) -> DataFrame:
    """Add the running maximum of ``value_col`` up to and including each row's period. ``df`` is read more than once."""
    bucketed = df.withColumn("_block", _block(F.col(period_col)))
    maxima = bucketed.groupBy("_block").agg(F.max(value_col).alias("peak"))
    # The list has one entry per time block, so its size depends on the time range rather than the row count.
    all_maxima = maxima.withColumn(
        "peaks", global_aggregate(maxima, F.collect_list(F.struct("_block", "peak")))
    )
    prior_blocks = F.filter("peaks", lambda entry: entry["_block"] < F.col("_block"))
    prior_maxima = all_maxima.select(
        "_block", F.array_max(prior_blocks["peak"]).alias("_carried")
    )
    block_max = F.max(value_col).over(Window.partitionBy("_block").orderBy(period_col))
    return bucketed.join(prior_maxima, "_block").select(
        *df.columns, F.greatest(block_max, "_carried").alias(name)
    )
