"""Tiled self-join that pairs rows with the same key but different groups, even for heavily skewed keys.

Input rows have a non-null ``group`` and an ``active`` flag; the left row of a pair must be active. Each
key's rows are split into blocks, and each pair of blocks (a tile) gets its own join key. Blocks of the
key's largest group are never joined to each other, so the cost of a dominant group is only linear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.execution import shuffle_partitions


def plan_tiles(df: DataFrame, key: str, rows_per_block: int) -> DataFrame:
    """Return one row per key that can produce pairs, with its ``largest`` group and block counts per side."""
    count_exprs = F.count("*").alias("size"), F.count_if("active").alias("active")
    largest_group = F.max(F.struct("size", "group", "active")).alias("largest")
    groups_by_key = df.groupBy(key, "group").agg(*count_exprs).groupBy(key)
    key_totals = groups_by_key.agg(
        largest_group, F.sum("size").alias("size"), F.sum("active").alias("active")
    )

    def count_blocks(count_col: str) -> Column:
        major_count = F.col("largest")[count_col]
        minor_blocks, major_blocks = (
            F.ceil(n / rows_per_block)
            for n in (F.col(count_col) - major_count, major_count)
        )
        return F.struct(minor_blocks.alias("minor"), major_blocks.alias("major"))

    pairable_keys = key_totals.filter("size > largest.size AND active > 0")
    return pairable_keys.select(
        key, "largest.group", count_blocks("active"), count_blocks("size")
    ).toDF(key, "largest", "left_blocks", "right_blocks")


def join_tiles(planned_df: DataFrame, key: str, row_id_col: str) -> DataFrame:
    """Pair each active row ``a`` with each row ``b`` of another group, given rows joined to their key's tile plan."""
    tile_keys = [key, "left_block", "right_block"]
    num_partitions = shuffle_partitions(planned_df.sparkSession)
    # A small input can produce many pairs, so Spark must not coalesce partitions or broadcast either side.
    left = (
        _replicate_to_tiles(planned_df.filter("active"), row_id_col, "left", "right")
        .repartition(num_partitions, *tile_keys)
        .alias("a")
    )
    right = (
        _replicate_to_tiles(planned_df, row_id_col, "right", "left")
        .repartition(num_partitions, *tile_keys)
        .alias("b")
    )
    return left.join(right.hint("merge"), tile_keys).filter("a.group <> b.group")


def _replicate_to_tiles(
    df: DataFrame, row_id_col: str, side: str, other_side: str
) -> DataFrame:
    """Hash each row to a block, numbering minor groups' blocks first, and replicate it per block it joins to."""
    is_major = F.col("group") == F.col("largest")
    row_hash = F.xxhash64(row_id_col)
    blocks = F.col(f"{side}_blocks")
    other_blocks = F.col(f"{other_side}_blocks")
    block_id = F.when(
        is_major, blocks["minor"] + F.pmod(row_hash, blocks["major"])
    ).otherwise(F.pmod(row_hash, blocks["minor"]))
    num_replicas = other_blocks["minor"] + F.when(is_major, 0).otherwise(
        other_blocks["major"]
    )
    assigned_df = df.filter(num_replicas > 0).withColumn(f"{side}_block", block_id)
    return assigned_df.withColumn(
        f"{other_side}_block", F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )
