"""Purge load-test orders from the source and every warehouse layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.document import with_string_fields
from tallyhouse.functions.text import WHITESPACE
from tallyhouse.model import (
    BRONZE,
    FACTS,
    LANDING,
    LOAD_TEST_PREFIX,
    REJECTED,
    SILVER,
    SOURCE,
)
from tallyhouse.operators.execution import map_concurrently, repartition_small_scan
from tallyhouse.operators.merge import union_by_name
from tallyhouse.plans import daily_sales
from tallyhouse.sources.warehouse import Snapshot, Warehouse, branch

PURGED_TABLES = (SOURCE, BRONZE, SILVER, REJECTED, FACTS)


def purge_orders(warehouse: Warehouse, prefix: str) -> DataFrame:
    """Atomically rewrite the tables without the orders whose ID starts with the literal ``prefix``.

    Leading whitespace in an ID is ignored, and rows without an ID are kept. Returns row counts per table.
    """
    if not prefix:
        raise ValueError("An empty prefix would purge every order")
    before = warehouse.snapshot()
    with warehouse.transaction() as tx:
        table_names = [name for name in (*PURGED_TABLES, LANDING) if tx.has_files(name)]
        map_concurrently(
            tx.spark,
            lambda name: tx.replace(name, exclude_order_prefix(tx.table(name), prefix)),
            table_names,
        )
        daily_sales.follow_rewrite(tx)
    return _row_counts(before, warehouse.snapshot())


def exclude_order_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Filter out rows whose ``order_id`` starts with ``prefix``, using the payload's ID if the column is absent."""
    keyed_df = (
        df
        if "order_id" in df.columns
        else with_string_fields(repartition_small_scan(df), "order_id")
    )
    has_prefix = F.regexp_replace("order_id", f"^[{WHITESPACE}]+", "").startswith(
        prefix
    )
    return keyed_df.filter(~has_prefix.eqNullSafe(True)).select(*df.columns)


def purge_test_orders(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    prefix: str = LOAD_TEST_PREFIX,
) -> DataFrame:
    """Purge load-test orders and report each table's row count before and after."""
    return purge_orders(branch(spark, location, output), prefix)


def _row_counts(before: Snapshot, after: Snapshot) -> DataFrame:
    tagged_df = union_by_name(
        snapshot.table(name).select(
            F.lit(name).alias("table_name"), F.lit(snapshot is after).alias("kept")
        )
        for snapshot in (before, after)
        for name in PURGED_TABLES
    )
    # Add one placeholder row per table, excluded from both counts, so empty tables are reported too.
    placeholder_df = before.spark.range(1).select(
        F.explode(F.lit(list(PURGED_TABLES))).alias("table_name")
    )
    return (
        union_by_name([tagged_df, placeholder_df])
        .groupBy("table_name")
        .agg(
            F.expr("count_if(NOT kept) AS rows_before"),
            F.expr("count_if(kept) AS rows_after"),
        )
        .selectExpr(
            "table_name",
            "rows_before",
            "rows_before - rows_after AS rows_deleted",
            "rows_after",
        )
    )
