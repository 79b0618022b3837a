"""Reports on rejected documents: reasons by retailer, resolution status and review samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.cleaning.document import with_string_fields
from tallyhouse.functions.dates import micros_between, micros_to_seconds
from tallyhouse.functions.text import or_unknown
from tallyhouse.model import BRONZE, REJECTED, SILVER
from tallyhouse.operators.merge import get_earliest_rows, latest
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.warehouse import read_tables


def reject_reasons_by_retailer(spark: SparkSession, location: str) -> DataFrame:
    """Count rejections per retailer and failed validation rule. Only rejected payloads are parsed."""
    tables = read_tables(spark, location)
    rule_name = F.substring_index("reject_reason", ":", 1).alias("rule_name")
    rejected = tables.table(REJECTED).select(
        "bronze_id", "rejected_id", "mongo_id", rule_name
    )
    payloads = tables.lookup(BRONZE, rejected.select("bronze_id").distinct())
    retailers = with_string_fields(payloads, "retailer_id").filter("retailer_id <> ''")
    counts = (
        latest(rejected, ["bronze_id"], "rejected_id")
        .join(retailers.select("bronze_id", "retailer_id"), "bronze_id", "left")
        .groupBy(or_unknown("retailer_id"), "rule_name")
        .agg(
            F.count("*").alias("rejects"),
            F.expr("count(DISTINCT nullif(mongo_id, '')) AS documents"),
        )
    )
    retailer_total = F.sum("rejects").over(Window.partitionBy("retailer_id"))
    return counts.withColumn("reject_share", F.col("rejects") / retailer_total)


def reject_resolution(spark: SparkSession, location: str) -> DataFrame:
    """Report each rejected document's reasons and whether it was accepted after its last rejection."""
    tables = read_tables(spark, location)
    sort_key = F.struct("bronze_id", "rejected_id")
    by_document = tables.table(REJECTED).filter("mongo_id <> ''").groupBy("mongo_id")
    rejections = by_document.agg(
        F.min_by("reject_reason", sort_key).alias("first_reason"),
        F.max_by("reject_reason", sort_key).alias("last_reason"),
        F.count_distinct("bronze_id").alias("times_rejected"),
        F.min_by("rejected_at", sort_key).alias("first_rejected_at"),
    )
    accepted = tables.table(SILVER).select(
        "mongo_id", "bronze_id", "silver_id", "cleaned_at"
    )
    last_rejections = by_document.agg(F.max("bronze_id").alias("last_rejected"))
    fixes = salted_join(accepted, last_rejections, "mongo_id", "silver_id").filter(
        "bronze_id > last_rejected"
    )
    first_fixes = get_earliest_rows(
        fixes, ["mongo_id"], F.struct("bronze_id", "silver_id")
    )
    return rejections.join(first_fixes, "mongo_id", "left").select(
        "mongo_id",
        "first_reason",
        "last_reason",
        "times_rejected",
        F.when(F.isnull("silver_id"), "open").otherwise("fixed").alias("outcome"),
        F.col("silver_id").alias("fix_silver_id"),
        micros_to_seconds(micros_between("first_rejected_at", "cleaned_at")).alias(
            "seconds_to_fix"
        ),
    )


def reject_review_sample(
    spark: SparkSession, location: str, per_reason: int = 20
) -> DataFrame:
    """Return a deterministic sample of rejected documents per reason, with raw payloads for manual review.

    Only the ids are sampled. Materializing the sample tells Spark that it is small, so Spark
    broadcasts it instead of shuffling the payloads.
    """
    tables = read_tables(spark, location)
    bronze = tables.table(BRONZE).select("bronze_id", "payload")
    rejected = tables.table(REJECTED).select("reject_reason", "bronze_id").distinct()
    candidates = rejected.join(bronze, "bronze_id", "left_semi")
    sample_window = Window.partitionBy("reject_reason").orderBy(
        F.sha2(F.col("bronze_id").cast("string"), 256)
    )
    ranked = candidates.withColumn("sample_no", F.row_number().over(sample_window))
    counts = candidates.groupBy("reject_reason").agg(F.count("*").alias("candidates"))
    sample = materialize(
        ranked.filter(F.col("sample_no") <= per_reason).join(counts, "reject_reason")
    )
    return sample.join(bronze, "bronze_id").select(
        "reject_reason", "sample_no", "bronze_id", "candidates", "payload"
    )
