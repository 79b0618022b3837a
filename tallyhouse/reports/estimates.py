"""Approximate aggregations that shuffle mergeable, bounded-size sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.document import with_string_fields
from tallyhouse.functions.amounts import AMOUNT_TYPE, net_amount
from tallyhouse.functions.text import ALL, or_unknown
from tallyhouse.model import DATE, FACTS, PRODUCT, RETAILER, SILVER, TABLES
from tallyhouse.sources.documents import stored_documents
from tallyhouse.sources.members import join_dimensions
from tallyhouse.sources.warehouse import Transaction, branch, read_tables

BUYER_SKETCHES = "buyer_sketches"
BUYER_SKETCH_COLUMNS = {
    "retailer_id": "string",
    "month_label": "string",
    "orders": "bigint",
    "buyers": "binary",
}

# 2**14 HyperLogLog registers: a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Up to this quantity, a double represents the net amount to the cent at any price.
_ORDINARY_QUANTITY = 1_000
# The error in estimated counts is at most 3.5 / TRACKED_KEYS of the total row count.
TRACKED_KEYS = 4_096
MERGE_BUCKETS = 1_024


def store_buyer_sketches(tx: Transaction) -> DataFrame:
    """Write a HyperLogLog sketch of buyers per retailer and month, and return the stored table."""
    month_label = F.substring_index(F.col("full_date").cast("string"), "-", 2).alias(
        "month_label"
    )
    months = tx.table(DATE.table).select("date_key", month_label)
    sketches = (
        join_dimensions(tx.table(FACTS).join(months, "date_key"), tx, RETAILER)
        .groupBy("retailer_id", "month_label")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_key", HLL_BITS).alias("buyers"),
        )
    )
    tx.define(BUYER_SKETCHES, BUYER_SKETCH_COLUMNS)
    return tx.replace(BUYER_SKETCHES, sketches)


def buyers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per retailer and month, with subtotals and a grand total, without scanning facts."""
    buyers = F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers")
    return (
        sketches.cube("retailer_id", "month_label")
        .agg(F.sum("orders").alias("order_count"), buyers)
        .fillna(ALL)
    )


def approx_distinct_customers(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per retailer and month, with totals, from sketches written to ``output``."""
    with branch(spark, location, output).transaction() as tx:
        return buyers_from_sketches(store_buyer_sketches(tx))


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of net order value per product category."""
    snapshot = read_tables(spark, location)
    sales = join_dimensions(
        snapshot.table(FACTS), snapshot, PRODUCT, how="left"
    ).select(or_unknown("product_category"), "quantity", net_amount().alias("net"))
    net_double = F.col("net").cast("double")
    quantiles = F.percentile_approx(
        net_double, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = sales.groupBy("product_category").agg(
        F.count("*").alias("order_count"), quantiles.alias("values")
    )

    # The sketch stores doubles, which lose cent precision for very large amounts. Recover those exact
    # values from the facts, using a pushed-down filter so Parquet can skip rows with ordinary quantities.
    large_orders = sales.filter(
        ~F.col("quantity").between(-_ORDINARY_QUANTITY, _ORDINARY_QUANTITY)
    )
    exact_amounts = large_orders.groupBy(
        "product_category", net_double.alias("value")
    ).agg(F.min("net").alias("net"))
    exact_net = F.coalesce("net", F.col("value").cast(AMOUNT_TYPE))
    return (
        estimates.select(
            "product_category",
            "order_count",
            F.posexplode("values").alias("place", "value"),
        )
        .join(exact_amounts, ["product_category", "value"], "left")
        .groupBy("product_category", "order_count")
        .agg(
            *(
                F.max(F.when(F.col("place") == index, exact_net)).alias(name)
                for index, name in enumerate(QUANTILES)
            )
        )
    )


def approx_hot_keys(
    spark: SparkSession, location: str, share: float = 0.01
) -> DataFrame:
    """Estimate which customer, product and retailer ids appear in at least ``share`` of the source rows.

    The threshold is set at 75% of ``share`` to allow for sketch error, so no qualifying key is missed
    and no key below half of ``share`` is included.
    """
    kinds = ("customer", "product", "retailer")
    keys = with_string_fields(
        stored_documents(spark, location), *(f"{kind}_id" for kind in kinds)
    )
    top_k = int(2 / share)
    max_tracked = max(TRACKED_KEYS, 16 * top_k)

    def build_sketch(kind: str) -> Column:
        key_sql = f"nullif({kind}_id, '')"
        sketch_sql = f"approx_top_k_accumulate({key_sql}, {max_tracked})"
        return F.expr(
            f"struct('{kind}' AS key_kind, {sketch_sql} AS counters, count({key_sql}) AS total_rows)"
        )

    # Merge the per-task sketches with a two-level tree aggregation so no single task has to read them all.
    buckets = keys.withColumn("team", F.spark_partition_id() % MERGE_BUCKETS).groupBy(
        "team"
    )
    merged_sketch = F.expr(f"approx_top_k_combine(counters, {max_tracked})").alias(
        "counters"
    )
    return (
        buckets.agg(F.array(*map(build_sketch, kinds)).alias("sketches"))
        .selectExpr("inline(sketches)")
        .groupBy("key_kind")
        .agg(merged_sketch, F.sum("total_rows").alias("total_rows"))
        .withColumn("frequent", F.expr(f"approx_top_k_estimate(counters, {top_k})"))
        .selectExpr(
            "key_kind", "inline(frequent) AS (key_value, estimated_rows)", "total_rows"
        )
        .filter("key_value IS NOT NULL")
        .filter(F.col("estimated_rows") >= F.col("total_rows") * share * 0.75)
    )


def approx_silver_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile silver string columns per batch, with exact null and blank counts and approximate distinct counts."""

    def profile_column(name: str) -> Column:
        # Hash the values first, because the sketch would otherwise skip empty strings.
        sketch_sql = (
            f"hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {HLL_BITS})"
        )
        return F.expr(
            f"""struct(
                '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
                count_if(trim({name}) = '') AS blank_count, hll_sketch_estimate({sketch_sql}) AS distinct_values)"""
        )

    columns = [
        name
        for name, data_type in TABLES[SILVER].items()
        if data_type == "string" and name != "batch_id"
    ]
    batches = read_tables(spark, location).table(SILVER).groupBy("batch_id")
    return batches.agg(F.array(*map(profile_column, columns)).alias("profiles")).select(
        "batch_id", F.inline("profiles")
    )
