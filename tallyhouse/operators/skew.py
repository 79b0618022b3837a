"""Detect hot keys and mitigate data skew with salted joins."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.execution import shuffle_partitions

HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 1_000


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the most frequent values of ``key``, so callers can distribute them across tasks.

    The list is bounded: an omitted key has at most ``HOT_KEY_ROWS`` rows or ``1 / MAX_HOT_KEYS`` of
    the table. It only affects partitioning, never query results.
    """
    return find_hot_keys_from_counts(
        rows.filter(F.col(key).isNotNull()).groupBy(key).count(), key, "count"
    )


def find_hot_keys_from_counts(key_counts: DataFrame, key: str, count_col: str) -> list:
    """Like ``find_hot_keys``, but use precomputed row counts per key."""
    top_keys = (
        key_counts.filter(F.col(count_col) > HOT_KEY_ROWS)
        .orderBy(F.desc(count_col))
        .limit(MAX_HOT_KEYS)
    )
    return [value for (value,) in top_keys.select(key).collect()]


def salted_join(
    rows: DataFrame,
    summary_df: DataFrame,
    key: str,
    row_id_col: str,
    hot: Sequence | None = None,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows`` to ``summary_df`` (a few rows per key), salting hot keys by ``row_id_col``.

    Adaptive query execution splits skewed joins between tables, but not when one side comes directly
    from an aggregation on the join key. Instead, replicate each hot key's summary rows for every salt.
    """
    hot = find_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(summary_df, key, how)
    num_salts = (
        F.when(F.col(key).isin(list(hot)), 4 * shuffle_partitions(rows.sparkSession))
        .otherwise(1)
        .cast("bigint")
    )
    salt_col = f"_salt_{uuid.uuid4().hex}"
    salted_df = rows.withColumn(salt_col, F.pmod(F.xxhash64(row_id_col), num_salts))
    replicated_df = summary_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)
