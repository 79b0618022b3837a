"""Profile source documents before loading: payload schemas and arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.strict import get_accepted_orders
from tallyhouse.functions.amounts import net_amount
from tallyhouse.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    micros_between,
    month_start,
    utc_date,
    micros_to_seconds,
)
from tallyhouse.functions.json_text import fingerprint, json_members
from tallyhouse.functions.json_values import parse_json
from tallyhouse.functions.text import first_matching_name
from tallyhouse.model import SOURCE
from tallyhouse.operators.merge import get_earliest_rows
from tallyhouse.operators.scratch import materialize
from tallyhouse.sources.documents import stored_documents
from tallyhouse.sources.warehouse import read_tables

# Exclusive upper bound of each delay band, in microseconds.
DELAY_BANDS = {
    "negative": 0,
    "under_1h": MICROS_PER_HOUR,
    "under_1d": MICROS_PER_DAY,
    "under_7d": 7 * MICROS_PER_DAY,
    "under_30d": 30 * MICROS_PER_DAY,
}


def payload_schema_profile(spark: SparkSession, location: str) -> DataFrame:
    """Count documents per month, JSON path and type to reveal schema drift.

    Documents are first counted by schema hash to avoid shuffling payloads. One sample
    payload per schema is then fetched and flattened into paths.
    """
    schema_hash = fingerprint(F.schema_of_variant(parse_json("payload"))).alias(
        "structure"
    )
    month = month_start(utc_date("written_at")).alias("written_month")
    schema_counts = materialize(
        stored_documents(spark, location)
        .select("doc_seq", month, schema_hash)
        .distinct()
        .groupBy("written_month", "structure")
        .agg(F.count("*").alias("documents"), F.min("doc_seq").alias("doc_seq"))
    )
    payloads = read_tables(spark, location).table(SOURCE).select("doc_seq", "payload")
    members = json_members(F.when(F.isnotnull("structure"), F.col("payload")))
    return (
        payloads.join(schema_counts, "doc_seq")
        .distinct()
        .select("written_month", "documents", "doc_seq", F.inline_outer(members))
        .fillna({"json_path": "$", "json_type": "invalid"})
        .groupBy("written_month", "json_path", "json_type")
        .agg(
            F.sum("documents").alias("documents"),
            F.min("doc_seq").alias("first_doc_seq"),
        )
    )


def late_order_profile(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each retailer's orders by the delay between the sale and the first valid source document."""
    arrivals = get_accepted_orders(stored_documents(spark, location)).select(
        "order_id",
        "doc_seq",
        "retailer_id",
        micros_between("sold_at", "written_at").alias("delay"),
        net_amount().alias("net"),
    )
    delay_band = first_matching_name(
        {
            name: F.col("delay") < upper_bound
            for name, upper_bound in DELAY_BANDS.items()
        }
    )
    return (
        get_earliest_rows(arrivals, ["order_id"], "doc_seq")
        .groupBy(
            "retailer_id", F.coalesce(delay_band, F.lit("longer")).alias("delay_band")
        )
        .agg(
            F.count("*").alias("order_count"),
            F.sum("net").alias("net_amount"),
            micros_to_seconds(F.max("delay")).alias("max_delay_seconds"),
        )
    )
