"""Streaming star schema, daily sales and stock levels. A late-arriving old version never overwrites a newer one."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.cleaning.strict import get_accepted_orders
from tallyhouse.functions.amounts import AMOUNT_TYPE, gross_amount, net_amount
from tallyhouse.functions.dates import utc_date
from tallyhouse.model import (
    ADDRESS,
    CUSTOMER,
    FACTS,
    MEASURE_FIELDS,
    ORDER_COLUMNS,
    PAYMENT,
    PRODUCT,
    RETAILER,
)
from tallyhouse.operators.merge import latest
from tallyhouse.plans import daily_sales, star
from tallyhouse.plans.totals import restate_totals
from tallyhouse.sources.members import join_dimensions
from tallyhouse.sources.warehouse import Transaction, Warehouse, read_tables
from tallyhouse.streaming.increments import commit_increments, replay

DAILY_SALES = "live_daily_sales"
COUNTED_ORDERS = "live_counted_orders"
STOCK = "live_stock"

_DAILY_KEY_COLUMNS = {"retailer_id": "string", "sale_date": "date"}
_TOTAL_COLUMNS = {
    "order_count": "bigint",
    "units": "bigint",
    "gross_amount": AMOUNT_TYPE,
    "net_amount": AMOUNT_TYPE,
}
_COUNTED_ORDER_COLUMNS = {
    "order_id": "string",
    "doc_seq": "bigint",
    **_DAILY_KEY_COLUMNS,
    **{name: ORDER_COLUMNS[name] for name in MEASURE_FIELDS},
}
_STOCK_COLUMNS = {
    "product_id": "string",
    "quantity_in_stock": "int",
    "reported_at": "timestamp",
    "product_key": "bigint",
    "stored_stock": "int",
    "out_of_stock": "boolean",
}


def start_star(
    documents: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert dimensions and facts in one transaction per micro-batch to preserve referential integrity.

    The tables store each row's source ``doc_seq``, which handles duplicate and late documents without
    any streaming state. A batch-loaded star schema lacks these versions and is rejected.
    """

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        star.claim_for_stream(tx)
        orders_df = tx.stage(
            get_accepted_orders(batch_df.select(star.STREAM_VERSION, "payload"))
        )
        daily_sales.follow_increment(tx, orders_df, star.STREAM_VERSION)
        star.load_increment(tx, orders_df, star.STREAM_VERSION)

    return commit_increments(documents, warehouse, "star", write_batch, every=every)


def start_daily_sales(
    documents: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain totals per retailer and day, retracting an order's previous contribution when it is corrected."""
    measures = dict(
        zip(_TOTAL_COLUMNS, (F.lit(1), F.col("quantity"), gross_amount(), net_amount()))
    )

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        tx.define(DAILY_SALES, {**_DAILY_KEY_COLUMNS, **_TOTAL_COLUMNS})
        tx.define(COUNTED_ORDERS, _COUNTED_ORDER_COLUMNS)
        orders_df = tx.stage(
            get_accepted_orders(batch_df)
            .withColumn("sale_date", utc_date("sold_at"))
            .select(*_COUNTED_ORDER_COLUMNS)
        )
        existing_df = tx.stage(
            tx.lookup(COUNTED_ORDERS, orders_df.select("order_id").distinct())
        )
        latest_df = latest(orders_df.unionByName(existing_df), ["order_id"], "doc_seq")
        upserted_df = tx.upsert(COUNTED_ORDERS, latest_df, ["order_id"], "doc_seq")
        restate_totals(
            tx,
            DAILY_SALES,
            list(_DAILY_KEY_COLUMNS),
            measures,
            added=upserted_df,
            withdrawn=existing_df,
        )

    return commit_increments(
        documents, warehouse, "daily_sales", write_batch, every=every
    )


def start_stock_levels(
    documents: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    products: DataFrame | None = None,
) -> StreamingQuery:
    """Track the stock level reported with each product's latest sale, alongside the level in ``products``.

    ``products`` defaults to the warehouse's product dimension. Streaming state holds one report per product.
    """
    products = warehouse.table(PRODUCT.table) if products is None else products
    stored_stock_df = products.selectExpr(
        "product_id", "product_key", "quantity_in_stock AS stored_stock"
    )
    reports_df = (
        get_accepted_orders(documents)
        .filter("quantity_in_stock IS NOT NULL")
        .selectExpr(
            "product_id", "quantity_in_stock", "sold_at AS reported_at", "doc_seq"
        )
    )

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        stock_df = batch_df.join(stored_stock_df, "product_id", "left")
        tx.define(STOCK, _STOCK_COLUMNS)
        tx.upsert(
            STOCK,
            stock_df.withColumn("out_of_stock", F.col("quantity_in_stock") <= 0),
            ["product_id"],
        )

    latest_df = latest(reports_df, ["product_id"], F.struct("reported_at", "doc_seq"))
    return commit_increments(
        latest_df, warehouse, "stock_levels", write_batch, "update", every
    )


def stream_star_upsert(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build a star schema from the stream alone and return each order's latest valid version with its dimensions."""
    snapshot = replay(spark, location, output, start_star)
    return join_dimensions(
        snapshot.table(FACTS), snapshot, CUSTOMER, PRODUCT, RETAILER, ADDRESS, PAYMENT
    ).select(
        "order_id",
        "doc_seq",
        "date_key",
        *MEASURE_FIELDS,
        "customer_id",
        "customer_name",
        "product_id",
        "product_name",
        "retailer_id",
        "retailer_name",
        "province_city",
        "payment_type",
    )


def stream_daily_sales(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return order counts, units and amounts per retailer and UTC day, using each order's latest version."""
    totals_df = replay(spark, location, output, start_daily_sales).table(DAILY_SALES)
    return totals_df.filter("order_count > 0").select(
        *_DAILY_KEY_COLUMNS, *_TOTAL_COLUMNS
    )


def stream_product_stock(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return each product's latest reported stock alongside the level in the stored dimension."""
    start_query = partial(
        start_stock_levels, products=read_tables(spark, location).table(PRODUCT.table)
    )
    return (
        replay(spark, location, output, start_query)
        .table(STOCK)
        .select(*_STOCK_COLUMNS)
    )
