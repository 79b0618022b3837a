"""Product reports: top sellers, ABC classification, stock cover and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import (
    AMOUNT_TYPE,
    gross_amount,
    net_amount,
    coalesce_zero,
)
from tallyhouse.functions.dates import floor_div, month_start
from tallyhouse.functions.text import first_matching_name, or_unknown
from tallyhouse.model import DATE, FACTS, PRODUCT
from tallyhouse.operators.numbering import running_totals
from tallyhouse.operators.sequences import SkewAwareWindow, id_chunk
from tallyhouse.operators.skew import find_hot_keys, salted_join
from tallyhouse.sources.members import with_age, join_dimensions
from tallyhouse.sources.warehouse import read_tables

# Exclusive upper bound, per class, on the cumulative revenue percentage of higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}
COVER_DAYS = 28


def top_products_by_category(
    spark: SparkSession, location: str, top_n: int = 5
) -> DataFrame:
    """Return the products with the highest net sales per category and month.

    Filtering on the rank lets Spark keep only each task's ``top_n`` rows before the shuffle, so
    a very large category is never sent in full to a single task.
    """
    tables = read_tables(spark, location)
    monthly_sales = (
        join_dimensions(tables.table(FACTS), tables, DATE)
        .groupBy("product_key", month_start("full_date").alias("sale_month"))
        .agg(F.sum("quantity").alias("units"), F.sum(net_amount()).alias("net_amount"))
    )
    rank_window = Window.partitionBy("sale_month", "product_category").orderBy(
        F.desc("net_amount"), "product_id"
    )
    return (
        join_dimensions(monthly_sales, tables, PRODUCT)
        .withColumn("product_category", or_unknown("product_category"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select(
            "sale_month",
            "product_category",
            "rank_no",
            "product_id",
            "product_name",
            "units",
            "net_amount",
        )
    )


def product_abc_classes(spark: SparkSession, location: str) -> DataFrame:
    """Rank and classify products by gross revenue: A covers the first 80%, B the next 15% and C the rest."""
    tables = read_tables(spark, location)
    sales = tables.table(FACTS).filter("quantity > 0 AND price > 0")
    revenue = sales.groupBy("product_key").agg(F.sum(gross_amount()).alias("gross"))
    products = tables.table(PRODUCT.table).join(revenue, "product_key", "left")
    products = products.select(
        "product_id", coalesce_zero("gross").alias("gross_amount")
    )
    sort_order = [F.desc("gross_amount"), "product_id"]
    ranked, totals = running_totals(
        products, sort_order, rank_no=F.lit(1), running_gross=F.col("gross_amount")
    )
    preceding_gross = F.col("running_gross") - F.col("gross_amount")
    total_gross = F.lit(totals["running_gross"])
    class_conditions = {
        name: preceding_gross * 100 < total_gross * limit
        for name, limit in ABC_LIMITS.items()
    }
    return ranked.withColumns(
        {
            "running_gross": F.col("running_gross").cast(AMOUNT_TYPE),
            "abc_class": F.coalesce(first_matching_name(class_conditions), F.lit("C")),
        }
    )


def stock_cover(spark: SparkSession, location: str) -> DataFrame:
    """Estimate days of stock cover per product from sales in the last four weeks of the date dimension."""
    tables = read_tables(spark, location)
    recent_units = F.when(F.col("age_days") < COVER_DAYS, F.col("quantity"))
    product_sales = (
        with_age(tables.table(FACTS), tables)
        .groupBy("product_key")
        .agg(F.sum(recent_units).alias("units"), F.max("full_date").alias("last_sold"))
    )
    stock = (
        F.when(F.col("quantity_in_stock") < 0, 0)
        .otherwise(F.col("quantity_in_stock"))
        .cast("double")
    )
    days_of_cover = F.when(F.col("units") > 0, stock * COVER_DAYS / F.col("units"))
    products = tables.table(PRODUCT.table).join(product_sales, "product_key", "left")
    return products.select(
        "product_id",
        "quantity_in_stock",
        coalesce_zero("units").alias("units_28d"),
        "last_sold",
        days_of_cover.alias("days_of_cover"),
    )


def price_outliers(
    spark: SparkSession, location: str, factor: int = 3, min_sales: int = 5
) -> DataFrame:
    """Return facts priced more than ``factor`` times above or below their product's exact (lower) median.

    The median is computed from counts per distinct price, which avoids sorting all facts of a hot product.
    """
    sales = (
        read_tables(spark, location)
        .table(FACTS)
        .select("order_id", "product_key", "price")
    )
    cents = (F.col("price") * 100).cast("bigint")
    price_window = SkewAwareWindow(
        "product_key", ["price"], id_chunk(cents), find_hot_keys(sales, "product_key")
    )
    median_position = floor_div(F.col("overall") + 1, 2)
    medians = (
        price_window.with_sums(sales.groupBy("product_key", "price").count(), "count")
        .filter(
            median_position.between(
                F.col("running") - F.col("count") + 1, F.col("running")
            )
        )
        .filter((F.col("overall") >= min_sales) & (F.col("price") > 0))
        .selectExpr("product_key", "price AS median_price")
    )
    price = F.col("price")
    median = F.col("median_price")
    direction = first_matching_name(
        {"high": price > median * factor, "low": price * factor < median}
    )
    return (
        salted_join(sales, medians, "product_key", "order_id", price_window.hot)
        .select(
            "order_id",
            "product_key",
            "price",
            "median_price",
            direction.alias("direction"),
        )
        .filter("direction IS NOT NULL")
    )
