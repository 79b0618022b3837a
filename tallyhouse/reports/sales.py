"""Sales listings and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import gross_amount, net_amount
from tallyhouse.functions.text import ALL, or_unknown
from tallyhouse.model import (
    ADDRESS,
    CUSTOMER,
    DATE,
    FACTS,
    MEASURE_FIELDS,
    PAYMENT,
    PRODUCT,
    RETAILER,
)
from tallyhouse.sources.members import join_dimensions
from tallyhouse.sources.warehouse import read_tables

# Predicates per grain, finest first, that use a customer's previous order date to flag their first in a period.
_FIRST_VISIT = {
    "day": "true",
    "month": "previous IS NULL OR previous < trunc(full_date, 'month')",
    "year": "previous IS NULL OR previous < trunc(full_date, 'year')",
    "all": "previous IS NULL",
}


def fact_listing(spark: SparkSession, location: str) -> DataFrame:
    """List every fact with its measures, lineage columns and exact gross and net amounts."""
    facts = (
        read_tables(spark, location)
        .table(FACTS)
        .select("order_id", *MEASURE_FIELDS, "batch_id", "silver_id")
    )
    return facts.withColumns(
        {"gross_amount": gross_amount(), "net_amount": net_amount()}
    )


def star_join_listing(spark: SparkSession, location: str) -> DataFrame:
    """List each order with its date and its customer, product and retailer names."""
    tables = read_tables(spark, location)
    orders = join_dimensions(
        tables.table(FACTS), tables, DATE, CUSTOMER, PRODUCT, RETAILER
    )
    return orders.select(
        "order_id", "full_date", "customer_name", "product_name", "retailer_name"
    )


def sales_calendar_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up orders, exact distinct customers, units and amounts by day, month, year and overall.

    Each customer is counted on their first order date in a period. This makes the distinct count additive
    like the other measures, so the rollup runs on daily totals instead of fact rows.
    """
    tables = read_tables(spark, location)
    measures = {
        "order_count": F.lit(1),
        "units": F.col("quantity"),
        "gross_amount": gross_amount(),
        "discount_amount": F.col("discount"),
        "tax_amount": F.col("tax"),
    }
    sums = [F.sum(name).alias(name) for name in measures]
    # Each window partition holds at most one row per calendar day.
    previous_date = F.lag("full_date").over(
        Window.partitionBy("customer_key").orderBy("full_date")
    )
    daily_totals = (
        join_dimensions(tables.table(FACTS), tables, DATE)
        .groupBy("customer_key", "full_date")
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .withColumn("previous", previous_date)
        .groupBy("full_date")
        .agg(
            *sums,
            *(
                F.count_if(F.expr(cond)).alias(f"new_in_{grain}")
                for grain, cond in _FIRST_VISIT.items()
            ),
        )
    )
    day = F.col("full_date").cast("string")
    labels = {
        "year": F.substring_index(day, "-", 1),
        "month": F.substring_index(day, "-", 2),
        "day": day,
    }
    rollup_level = F.bit_count(F.grouping_id())
    period_totals = (
        daily_totals.withColumns(labels)
        .rollup(*labels)
        .agg(
            F.lit(list(_FIRST_VISIT))[rollup_level].alias("grain"),
            F.array(*(F.sum(f"new_in_{grain}") for grain in _FIRST_VISIT))[
                rollup_level
            ].alias("customers"),
            *sums,
        )
    )
    return period_totals.select(
        "grain",
        F.coalesce("day", "month", "year", F.lit("all")).alias("period_label"),
        "order_count",
        "customers",
        "units",
        "gross_amount",
        "discount_amount",
        "tax_amount",
        F.expr("gross_amount - discount_amount + tax_amount AS net_amount"),
    )


def sales_cube(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate sales by every combination of city, product category and payment type, with all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up columns: 4 city, 2 category, 1 payment type. Facts are
    pre-aggregated at the finest grain, so only the aggregates are expanded into the eight grouping sets.
    """
    tables = read_tables(spark, location)
    group_columns = ("province_city", "product_category", "payment_type")
    measures = {
        "order_count": F.lit(1),
        "units": F.col("quantity"),
        "net_amount": net_amount(),
    }
    return (
        join_dimensions(
            tables.table(FACTS), tables, ADDRESS, PRODUCT, PAYMENT, how="left"
        )
        .groupBy(*map(or_unknown, group_columns))
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .cube(*group_columns)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .fillna(ALL, list(group_columns))
        .select("rollup_level", *group_columns, *measures)
    )
