"""Join and grouping helpers for tables too large to broadcast and for heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiredesk.operators.groups import salt
from wiredesk.storage.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20

# Estimated hash table footprint of a row with a few fixed-width columns.
_ROW_BYTES = 64


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    payload_bytes: Column | int = 0,
    spread_by: Column | str | None = None,
) -> DataFrame:
    """Join a narrow lookup table to ``df``, using a broadcast join if it fits and a shuffle hash join otherwise.

    The lookup is materialized first to estimate its size; ``payload_bytes`` is the size of a row's strings and arrays.
    For skewed join keys, set ``spread_by`` to a column that varies within a key. The shuffle is then salted, and
    each lookup row is replicated only to the salts present for its key, at the cost of a second scan of the keys.
    """
    lookup_df = materialize(lookup_df)
    if (
        lookup_df.agg(F.sum(F.lit(payload_bytes) + _ROW_BYTES)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), key, how)
    if spread_by is None:
        return df.join(lookup_df.hint("shuffle_hash"), key, how)
    salted_df = df.withColumn("_salt", salt(spread_by))
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(
        salted_lookup_df.hint("shuffle_hash"), [key, "_salt"], how
    ).drop("_salt")


def assign_block(column: Column | str, n_blocks: Column | int) -> Column:
    """Assign a block number by hashing ``column``, so the result is deterministic across task retries."""
    return F.pmod(F.xxhash64(column), F.lit(n_blocks))


def tiles(members_df: DataFrame, group_col: str, load: Column) -> DataFrame:
    """Assign the members (``id``, ``settled``) of each group to bounded-size tiles for pairwise comparison.

    Each member is hashed to a ``block`` and uses the fraction ``load`` of its capacity. A ``tile`` covers one or two
    blocks. Every pair in a group shares a tile unless both are ``settled``, as such pairs need no comparison. A large
    group with few unsettled members therefore takes linear work, and a fully settled group produces no tiles.
    """
    members_df = materialize(members_df)
    is_settled = F.col("settled")
    n_open = F.col("_n_open")
    n_settled = F.col("_n_settled")
    block_counts_df = members_df.groupBy(group_col).agg(
        F.ceil(F.sum(F.when(is_settled, 0).otherwise(load))).alias("_n_open"),
        F.ceil(F.sum(F.when(is_settled, load).otherwise(0))).alias("_n_settled"),
    )
    block = F.when(is_settled, n_open + assign_block("id", n_settled)).otherwise(
        assign_block("id", n_open)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_settled, n_open).otherwise(n_open + n_settled) - 1
    )
    tile = F.struct(
        F.least("block", "_partner").alias("low"),
        F.greatest("block", "_partner").alias("high"),
    )
    return (
        join_lookup(
            members_df, block_counts_df.filter(n_open > 0), group_col, spread_by="id"
        )
        .select(
            *members_df.columns,
            block.alias("block"),
            F.explode(paired_blocks).alias("_partner"),
        )
        .select(*members_df.columns, "block", tile.alias("tile"))
    )


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], columns: Sequence[str]
) -> DataFrame:
    """Build a small DataFrame from plan literals. Unlike ``createDataFrame``, this starts no Python workers."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in zip(columns, row)])
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
