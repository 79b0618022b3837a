"""Deduplicate by key, union DataFrames and conditionally update rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import bloom_semi_join, bloom_anti_join


def latest(rows: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Return the entire row with the greatest ``order`` for each key, including any null values.

    This uses an aggregate instead of a window, so each task reduces its share of a hot key to one row
    before the shuffle. Select the required columns first, since all columns are shuffled.
    """
    return _select_row_per_key(F.max_by, rows, keys, order)


def latest_of_few_repeats(
    rows: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Deduplicate like ``latest``, for materialized rows with few duplicate keys and a non-null ``order``.

    Keys are counted first, so rows that the Bloom filter proves unique skip the sort and shuffle.
    """
    duplicate_keys = (
        rows.groupBy(*keys).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    )
    return latest(bloom_semi_join(rows, duplicate_keys, keys), keys, order).unionByName(
        bloom_anti_join(rows, duplicate_keys, keys)
    )


def get_earliest_rows(
    rows: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the row with the smallest ``order`` for each key; see ``latest``."""
    return _select_row_per_key(F.min_by, rows, keys, order)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def single_row(spark: SparkSession, values: Mapping[str, Any]) -> DataFrame:
    """Create a single-row DataFrame from literals or expressions without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )


def update_where(
    rows: DataFrame, condition: Column, values: Mapping[str, Any]
) -> DataFrame:
    """Set columns to literals or expressions in the rows that match ``condition``."""
    return rows.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def _select_row_per_key(
    agg_func: Callable, rows: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(agg_func(values, order).alias("_row"))
        .select(*keys, "_row.*")
    )
