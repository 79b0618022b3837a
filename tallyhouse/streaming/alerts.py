"""Streaming data quality monitoring and resubmission alerts for source documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.cleaning import strict
from tallyhouse.cleaning.document import with_string_fields
from tallyhouse.functions.dates import MICROS_PER_DAY, floor_div, micros_to_seconds
from tallyhouse.functions.text import strip
from tallyhouse.operators.merge import union_by_name
from tallyhouse.operators.skew import salted_join
from tallyhouse.operators.tiling import join_tiles, plan_tiles
from tallyhouse.sources.warehouse import Snapshot, Transaction, Warehouse
from tallyhouse.streaming.increments import commit_increments, replay

QUALITY_WINDOWS = "quality_windows"
SUBMISSIONS = "submissions"
RESUBMISSIONS = "resubmission_alerts"
RESUBMISSION_GAP = 2 * MICROS_PER_DAY
BLOCK_SUBMISSIONS = 256

_WINDOW_COLUMNS = {
    "window_start": "timestamp",
    "documents": "bigint",
    "rejected": "bigint",
    "missing_order_ids": "bigint",
    "alert_level": "string",
}
_SUBMISSION_COLUMNS = {
    "doc_seq": "bigint",
    "order_id": "string",
    "mongo_id": "string",
    "micros": "bigint",
}
_PAIR_COLUMNS = {
    "first_seq": "bigint",
    "second_seq": "bigint",
    "order_id": "string",
    "gap_seconds": "bigint",
}


def start_quality_monitor(
    documents: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count document versions, rejects and missing order ids in 24-hour windows sliding every six hours.

    Alert levels match the batch checks: a missing order id is an error, any other reject a warning.
    """
    validated_df = strict.judge_orders(documents).select(
        "doc_seq", "written_at", "reject_reason"
    )
    is_missing_order_id = F.col("reject_reason").isin(
        strict.MISSING_ORDER_ID, strict.NOT_AN_OBJECT
    )
    window_counts_df = (
        validated_df.dropDuplicates(["doc_seq"])
        .groupBy(F.window("written_at", "24 hours", "6 hours"))
        .agg(
            F.count("*").alias("documents"),
            F.count("reject_reason").alias("rejected"),
            F.count_if(is_missing_order_id).alias("missing_order_ids"),
        )
    )
    alert_level = (
        F.when(F.col("missing_order_ids") > 0, "error")
        .when(F.col("rejected") > 0, "warning")
        .otherwise("ok")
    )
    metrics_df = window_counts_df.withColumns(
        {"window_start": F.col("window.start"), "alert_level": alert_level}
    )

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        tx.define(QUALITY_WINDOWS, _WINDOW_COLUMNS)
        tx.upsert(QUALITY_WINDOWS, batch_df, ["window_start"])

    return commit_increments(
        metrics_df, warehouse, "quality_monitor", write_batch, "update", every
    )


def start_resubmission_alerts(
    documents: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append an alert for each pair of an order's versions written within two days under different document ids.

    Submission history is stored in a table, and each micro-batch is compared with the history of its orders.
    Skewed orders with many submissions are split into blocks to spread the comparison across tasks.
    """

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        tx.define(SUBMISSIONS, _SUBMISSION_COLUMNS)
        tx.define(RESUBMISSIONS, _PAIR_COLUMNS)
        new_df = tx.stage(batch_df)
        existing_df = tx.lookup(SUBMISSIONS, new_df.select("order_id").distinct())
        combined_df = union_by_name(
            [
                existing_df.withColumn("active", F.lit(False)),
                new_df.withColumn("active", F.lit(True)),
            ]
        )
        tx.append(RESUBMISSIONS, _find_resubmission_pairs(tx, tx.stage(combined_df)))
        tx.upsert(SUBMISSIONS, new_df, ["order_id", "doc_seq"], "micros")

    def get_committed_keys(snapshot: Snapshot) -> DataFrame:
        return snapshot.unmerged(SUBMISSIONS).select("doc_seq")

    submissions_df = _extract_submissions(documents).dropDuplicates(["doc_seq"])
    return commit_increments(
        submissions_df,
        warehouse,
        "resubmission_alerts",
        write_batch,
        every=every,
        recorded=get_committed_keys,
    )


def stream_quality_monitor(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return version, reject and missing order id counts and the alert level per sliding window of write time."""
    return (
        replay(spark, location, output, start_quality_monitor)
        .table(QUALITY_WINDOWS)
        .select(*_WINDOW_COLUMNS)
    )


def stream_resubmitted_orders(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return the version pairs where an order was submitted under different document ids within two days."""
    return replay(spark, location, output, start_resubmission_alerts).table(
        RESUBMISSIONS
    )


def _extract_submissions(documents: DataFrame) -> DataFrame:
    parsed_df = with_string_fields(documents.filter("mongo_id IS NOT NULL"), "order_id")
    columns = (
        "doc_seq",
        strip("order_id").alias("order_id"),
        "mongo_id",
        F.unix_micros("written_at").alias("micros"),
    )
    return parsed_df.select(*columns).filter("order_id <> ''")


def _find_resubmission_pairs(tx: Transaction, submissions_df: DataFrame) -> DataFrame:
    """Return the resubmission pairs in which at least one submission is new (``active``).

    Pairs are joined in the later submission's two-day time bucket, so each row is replicated to its own
    bucket and the next. Versions of a bucket's dominant document are never compared with each other.
    """
    bucket = floor_div(F.col("micros"), RESUBMISSION_GAP)
    bucketed_df = submissions_df.withColumn(
        "ahead", F.explode(F.lit([0, 1]))
    ).withColumns(
        {
            "meeting": F.concat_ws(" ", bucket + F.col("ahead"), "order_id"),
            "group": F.col("mongo_id"),
        }
    )
    tile_plan_df = tx.stage(plan_tiles(bucketed_df, "meeting", BLOCK_SUBMISSIONS))
    gap_micros = F.abs(F.col("a.micros") - F.col("b.micros"))
    return (
        join_tiles(
            tx.stage(salted_join(bucketed_df, tile_plan_df, "meeting", "doc_seq")),
            "meeting",
            "doc_seq",
        )
        .filter(
            "least(a.ahead, b.ahead) = 0 AND (a.doc_seq < b.doc_seq OR NOT b.active)"
        )
        .filter(gap_micros <= RESUBMISSION_GAP)
        .select(
            F.least("a.doc_seq", "b.doc_seq").alias("first_seq"),
            F.greatest("a.doc_seq", "b.doc_seq").alias("second_seq"),
            "a.order_id",
            micros_to_seconds(gap_micros).alias("gap_seconds"),
        )
    )
