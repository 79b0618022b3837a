"""Preview the results of the cleaning rules on the source documents without loading anything.

Each document version is counted once. Rows are deduplicated after parsing, so that only the narrow
results are shuffled rather than the full payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning import lenient, strict
from tallyhouse.cleaning.document import finalize_orders, parse_orders
from tallyhouse.functions.amounts import net_amount
from tallyhouse.model import MEASURE_FIELDS
from tallyhouse.sources.documents import stored_documents


def parse_order_values(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's timestamp and numeric fields as warehouse types, or null where unparseable."""
    parsed_df = parse_orders(stored_documents(spark, location))
    return parsed_df.select(
        "doc_seq", "sold_at", *MEASURE_FIELDS, "quantity_in_stock", "retailer_rating"
    ).distinct()


def validate_order_documents(spark: SparkSession, location: str) -> DataFrame:
    """Return the first strict rule that each document fails, or null if it would be accepted."""
    return (
        strict.judge_orders(stored_documents(spark, location))
        .select("doc_seq", "reject_reason")
        .distinct()
    )


def lenient_transform(spark: SparkSession, location: str) -> DataFrame:
    """Return the documents that the lenient rules can repair, with their repaired values."""
    repaired_df = lenient.repair_orders(stored_documents(spark, location)).filter(
        "failed_field IS NULL"
    )
    return repaired_df.select(
        "doc_seq", "order_id", "sold_at", *MEASURE_FIELDS, "customer_name"
    ).distinct()


def strict_lenient_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Compare the rule sets by document count and net amount for each pair of strict and lenient results."""
    parsed_df = parse_orders(stored_documents(spark, location))
    passes_lenient = F.col("failed_field").isNull()
    results_df = finalize_orders(
        parsed_df, reason=strict.reject_reason(), **lenient.repairs()
    ).select(
        "doc_seq",
        F.coalesce("reason", F.lit("accepted")).alias("strict_verdict"),
        F.when(passes_lenient, "passed").otherwise("failed").alias("lenient_verdict"),
        F.when(passes_lenient, net_amount()).alias("net"),
    )
    return (
        results_df.distinct()
        .groupBy("strict_verdict", "lenient_verdict")
        .agg(F.count("*").alias("documents"), F.sum("net").alias("lenient_net"))
    )
