"""Upsert individual dimensions from pending silver rows and report the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.model import (
    ADDRESS,
    CUSTOMER,
    DATE,
    PAYMENT,
    PRODUCT,
    RETAILER,
    TABLES,
    Dimension,
)
from tallyhouse.plans import star
from tallyhouse.sources import progress
from tallyhouse.sources.warehouse import Warehouse, branch, read_tables


def upsert_dimension(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Upsert and commit the dimension. Return it with an ``action`` column: inserted, updated or unchanged."""
    attributes = F.struct(dimension.key, *dimension.attributes)
    with warehouse.transaction() as tx:
        before_df = tx.table(dimension.table).select(
            dimension.key, attributes.alias("before")
        )
        star.load_dimensions(
            tx, star.with_calendar(progress.pending_rows(tx)), "silver_id", [dimension]
        )
        dimension_df = tx.table(dimension.table).join(before_df, dimension.key, "left")
    action = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == attributes, "unchanged")
        .otherwise("updated")
    )
    return dimension_df.select(*TABLES[dimension.table], action.alias("action"))


def dim_customer_upsert(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert each customer's name, contact details and membership from the latest row, preserving surrogate keys."""
    return upsert_dimension(branch(spark, location, output), CUSTOMER)


def dim_product_upsert(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert each product's name, category, brand and stock from the latest row, preserving surrogate keys."""
    return upsert_dimension(branch(spark, location, output), PRODUCT)


def dim_retailer_upsert(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert each retailer's name, contact details and rating from the latest row, preserving surrogate keys."""
    return upsert_dimension(branch(spark, location, output), RETAILER)


def dim_address_upsert(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Insert new addresses. Each distinct spelling is a separate dimension member."""
    return _flag_new(upsert_dimension(branch(spark, location, output), ADDRESS))


def dim_payment_upsert(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Insert new payment methods. Each distinct spelling is a separate dimension member."""
    return _flag_new(upsert_dimension(branch(spark, location, output), PAYMENT))


def dim_date_upsert(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Insert the UTC sale dates of new orders. Dates without sales are not filled in."""
    return _flag_new(upsert_dimension(branch(spark, location, output), DATE))


def dimension_key_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Look up the existing surrogate keys for each pending silver row and count its unresolved keys."""
    snapshot = read_tables(spark, location)
    dates_df = snapshot.table(DATE.table).select("full_date", "date_key")
    pending_df = progress.pending_rows(snapshot).withColumn(
        "full_date", utc_date("sold_at")
    )
    keyed_df = star.with_surrogate_keys(
        pending_df, star.read_dimensions(snapshot)
    ).join(dates_df, "full_date", "left")
    key_cols = [
        dimension.key
        for dimension in (CUSTOMER, PRODUCT, RETAILER, ADDRESS, PAYMENT, DATE)
    ]
    return keyed_df.select(
        "silver_id",
        *key_cols,
        sum(F.isnull(key).cast("int") for key in key_cols).alias("unresolved"),
    )


def _flag_new(dimension_df: DataFrame) -> DataFrame:
    return dimension_df.withColumn("is_new", F.col("action") == "inserted").drop(
        "action"
    )
