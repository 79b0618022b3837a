"""Retailer performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import gross_amount, net_amount, coalesce_zero
from tallyhouse.functions.dates import month_start
from tallyhouse.model import DATE, FACTS, RETAILER
from tallyhouse.sources.members import join_dimensions
from tallyhouse.sources.warehouse import read_tables


def retailer_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly revenue, customers, discount rate, month-over-month change and rank per retailer.

    The windows process one row per retailer and month, regardless of the size of the fact table.
    """
    tables = read_tables(spark, location)
    discount_rate = F.try_divide(
        F.sum("discount").cast("double"), F.sum(gross_amount()).cast("double")
    )
    monthly_sales = (
        join_dimensions(tables.table(FACTS), tables, RETAILER, DATE)
        .groupBy("retailer_id", month_start("full_date").alias("sale_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_key").alias("customers"),
            F.sum(net_amount()).alias("net_amount"),
            discount_rate.alias("discount_rate"),
        )
    )
    retailer_window = Window.partitionBy("retailer_id").orderBy("sale_month")
    is_consecutive_month = F.lag("sale_month").over(retailer_window) == F.add_months(
        "sale_month", -1
    )
    return monthly_sales.withColumns(
        {
            "net_change": F.when(
                is_consecutive_month,
                F.col("net_amount") - F.lag("net_amount").over(retailer_window),
            ),
            "month_rank": F.rank().over(
                Window.partitionBy("sale_month").orderBy(F.desc("net_amount"))
            ),
        }
    )


def retailer_moving_sales(spark: SparkSession, location: str) -> DataFrame:
    """Compute each retailer's revenue for every calendar day, with rolling seven-day and year-to-date totals."""
    tables = read_tables(spark, location)
    dates = tables.table(DATE.table).select(
        "date_key", "full_date", F.year("full_date").alias("year")
    )
    # The cross join is bounded: neither dimension grows with sales volume.
    date_spine = (
        tables.table(RETAILER.table)
        .select("retailer_key", "retailer_id")
        .crossJoin(dates)
    )
    daily_sales = (
        tables.table(FACTS)
        .groupBy("retailer_key", "date_key")
        .agg(F.sum(net_amount()).alias("net"))
    )

    epoch_day = F.unix_date("full_date")
    rolling_7d_window = (
        Window.partitionBy("retailer_key").orderBy(epoch_day).rangeBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("retailer_key", "year").orderBy(epoch_day)
    net = coalesce_zero("net")
    return date_spine.join(daily_sales, ["retailer_key", "date_key"], "left").select(
        "retailer_id",
        "full_date",
        net.alias("net_amount"),
        F.sum(net).over(rolling_7d_window).alias("net_7d"),
        F.sum(net).over(ytd_window).alias("net_ytd"),
    )
