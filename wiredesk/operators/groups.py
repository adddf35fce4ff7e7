"""Aggregation, join and ranking helpers that tolerate heavy skew, such as one key with a third of all rows."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiredesk.storage.scratch import MaterializeFn, materialize

# Number of salt buckets a hot key is split into. Must be a power of two.
NUM_SALTS = 1024

MAX_BROADCAST_ROWS = 2_000_000


def salt(*columns: Column | str) -> Column:
    """Hash the columns to a salt in ``[0, NUM_SALTS)``. The salt is deterministic, so task retries reproduce it."""
    return F.hash(*columns).bitwiseAND(NUM_SALTS - 1)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row using a salted join, since a window would put each group in a single task.

    Keys must not be null. Rows should differ in their non-key columns, which determine the salt. Aggregates
    are replicated only to the salts present in each group, so salting adds no overhead for small groups.
    ``df`` is read twice.
    """
    salted = df.withColumn(
        "_salt", salt(*[column for column in df.columns if column not in keys])
    )
    aggregated = salted.groupBy(*keys).agg(
        F.collect_set("_salt").alias("_salt"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    return salted.join(
        aggregated.withColumn("_salt", F.explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def broadcast_if_small(df: DataFrame, keep: MaterializeFn = materialize) -> DataFrame:
    """Materialize and count a lookup table of fixed-width rows, adding a broadcast hint if it is small enough.

    Without the hint, Spark only learns a derived table's size once it is already shuffling the other side.
    Larger tables fall back to a shuffle join, where adaptive query execution (AQE) handles skewed keys.
    """
    materialized = keep(df)
    return (
        F.broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def estimate_num_partitions(df: DataFrame, rows_per_task: int) -> int:
    """Count ``df`` and return the partitions needed for ``rows_per_task``, with the session default as a minimum."""
    spark = df.sparkSession
    default_partitions = (
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return max(int(default_partitions), math.ceil(df.count() / rows_per_task))


def ranking_order(count: Column | str, label: str) -> list[Column]:
    """Return the sort order for all rankings: count descending, then label in code-point order, nulls last."""
    return [F.desc(count), F.asc_nulls_last(label)]


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows in the given order. Each task emits only its local top ``k``."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark also applies row-number limits of up to 1,000 before the shuffle, so a group of any size
    shuffles at most ``k`` rows per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based row number as ``rank``, avoiding the single task of an unpartitioned window.

    Rows are range-partitioned and sorted. A row's rank is its position in its partition plus the sizes of all
    preceding partitions, so only one summary row per partition is collected. Each output partition holds
    consecutive ranks, in order.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_place")).collect()
    )
    first_ranks = accumulate((size for _, size, _ in partition_stats), initial=1)
    offsets = {
        partition_id: rank - min_id
        for (partition_id, _, min_id), rank in zip(partition_stats, first_ranks)
    }
    offset_array = F.lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    rank = F.col("_place") + offset_array[F.col("_range")]
    return sorted_df.withColumn("rank", rank).drop("_range", "_place")


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery for use in another plan."""
    return df.agg(aggregate).scalar()
