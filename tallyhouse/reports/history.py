"""Reconstruct the history that the star schema overwrites, using silver rows from all batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import net_amount
from tallyhouse.functions.dates import (
    MICROS_PER_HOUR,
    month_start,
    time_bucket,
    utc_date,
)
from tallyhouse.functions.text import concat_matching_names
from tallyhouse.model import CUSTOMER, MEASURE_FIELDS, SILVER
from tallyhouse.operators.merge import latest
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.sequences import SkewAwareWindow, id_chunk
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.sources import progress
from tallyhouse.sources.warehouse import read_tables


def customer_history(spark: SparkSession, location: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's name, contacts and membership, by time of sale.

    Only the latest load of each order is used. A version is valid until the next one starts.
    """
    attributes = list(CUSTOMER.attributes.values())
    silver = read_tables(spark, location).table(SILVER)
    order_versions = silver.select(
        "order_id", "silver_id", "customer_id", "sold_at", *attributes
    )
    window = SkewAwareWindow(
        "customer_id",
        ["sold_at", "silver_id"],
        time_bucket("sold_at", MICROS_PER_HOUR),
        find_hot_keys(silver, "customer_id"),
    )
    aggregates = {"valid_from": (F.min, "sold_at"), "order_count": (F.sum, F.lit(1))}
    versions = materialize(
        window.runs(
            latest(order_versions, ["order_id"], "silver_id"), attributes, aggregates
        )
    )
    end_times = versions.selectExpr(
        "customer_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["customer_id", "version_no"], "left").select(
        "customer_id",
        "version_no",
        *attributes,
        "valid_from",
        "valid_to",
        "order_count",
    )


def order_restatements(spark: SparkSession, location: str) -> DataFrame:
    """Report loads that changed an order's sale time, measures or customer, with the change in net amount."""
    tracked_cols = ("sold_at", *MEASURE_FIELDS, "customer_id")
    silver = read_tables(spark, location).table(SILVER).withColumn("net", net_amount())
    window = SkewAwareWindow(
        "order_id",
        ["silver_id"],
        id_chunk("silver_id"),
        find_hot_keys(silver, "order_id"),
    )
    changed_fields = concat_matching_names(
        {name: F.col(name) != F.col(f"previous.{name}") for name in tracked_cols}
    )
    return (
        window.with_previous(silver, "previous", ["silver_id", "net", *tracked_cols])
        .select(
            "silver_id",
            "order_id",
            F.col("previous.silver_id").alias("previous_silver_id"),
            changed_fields.alias("changed_fields"),
            (F.col("net") - F.col("previous.net")).alias("net_change"),
        )
        .filter("changed_fields <> ''")
    )


def sales_as_of_each_batch(spark: SparkSession, location: str) -> DataFrame:
    """Report monthly sales as of each cleaned batch, showing how closed months were later restated.

    An order version is valid from its batch until the next batch that contains the order. Versions are
    pre-aggregated by validity interval, so only the totals are exploded to each batch in the interval.
    """
    snapshot = read_tables(spark, location)
    batch_ids = progress.batch_ids(snapshot, progress.CLEANED)
    batch_id_array = F.lit(batch_ids).cast("array<string>")
    order_versions = snapshot.table(SILVER, batch_ids).select(
        "order_id",
        "silver_id",
        F.array_position(batch_id_array, F.col("batch_id")).cast("int").alias("since"),
        month_start(utc_date("sold_at")).alias("sale_month"),
        net_amount().alias("net"),
    )
    # After deduplication, each window partition has at most one row per batch.
    next_batch_no = F.lead("since", 1, len(batch_ids) + 1).over(
        Window.partitionBy("order_id").orderBy("since")
    )
    interval_totals = (
        latest(order_versions, ["order_id", "since"], "silver_id")
        .withColumn("length", next_batch_no - F.col("since"))
        .groupBy("since", "length", "sale_month")
        .agg(F.count("*").alias("orders"), F.sum("net").alias("net"))
    )
    return (
        interval_totals.withColumn(
            "batch_id", F.explode(F.slice(batch_id_array, "since", "length"))
        )
        .groupBy("batch_id", "sale_month")
        .agg(F.sum("orders").alias("order_count"), F.sum("net").alias("net_amount"))
    )
