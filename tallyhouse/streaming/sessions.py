"""Sessionize each customer's orders, starting a new session after a gap of more than 30 minutes.

Spark's session windows require a watermark, which would drop late orders. Instead, each micro-batch is
merged with its customers' stored sessions, so a late order can still merge two sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.cleaning.strict import get_accepted_orders
from tallyhouse.functions.dates import MICROS_PER_MINUTE, micros_between, time_bucket
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.streaming.increments import commit_increments, replay

SESSIONS = "customer_sessions"
EVENTS = "session_events"
SESSION_GAP = 30 * MICROS_PER_MINUTE

_EVENT_COLUMNS = {"customer_id": "string", "order_id": "string", "sold_at": "timestamp"}
_SESSION_COLUMNS = {
    "customer_id": "string",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "event_count": "bigint",
}


def start_sessions(
    documents: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the sessions table. A session merged into another remains as a tombstone with zero events."""

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        tx.define(EVENTS, _EVENT_COLUMNS)
        tx.define(SESSIONS, _SESSION_COLUMNS)
        new_df = tx.stage(_preaggregate_events(tx.append(EVENTS, batch_df)))
        # Sessions only grow, so one that ended more than SESSION_GAP before these events cannot change.
        min_start_micros = (
            new_df.agg(F.min(F.unix_micros("session_start"))).first()[0] or 0
        )
        is_merge_candidate = F.col("session_end") >= F.timestamp_micros(
            F.lit(min_start_micros - SESSION_GAP)
        )
        existing_df = tx.lookup(
            SESSIONS, new_df.select("customer_id").distinct(), is_merge_candidate
        ).filter("event_count > 0")
        changes_df = merge_sessions(existing_df.select(*_SESSION_COLUMNS), new_df)
        tx.upsert(SESSIONS, changes_df, ["customer_id", "session_start"])

    events_df = get_accepted_orders(documents).select(*_EVENT_COLUMNS).dropDuplicates()
    return commit_increments(
        events_df,
        warehouse,
        "sessions",
        write_batch,
        every=every,
        recorded=lambda tx: tx.table(EVENTS),
    )


def merge_sessions(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return new and updated sessions, plus a zero-event tombstone for each session merged into another.

    Stored sessions are over 30 minutes apart and new events are pre-aggregated into 30-minute buckets,
    so a customer's window partition holds at most 96 rows per day, regardless of order volume.
    """
    intervals_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        "session_start", "is_new"
    )
    max_previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        micros_between(max_previous_end, "session_start") > SESSION_GAP, F.lit(True)
    )
    sessionized_df = intervals_df.withColumn("opens", is_session_start).withColumn(
        "session_no", F.count_if("opens").over(customer_window)
    )

    session_window = Window.partitionBy("customer_id", "session_no")
    merged_df = sessionized_df.withColumns(
        {
            "session_end": F.max("session_end").over(session_window),
            "event_count": F.when(
                F.col("opens"), F.sum("event_count").over(session_window)
            ).otherwise(0),
            "changed": F.max("is_new").over(session_window),
            "absorbed": ~F.col("is_new")
            & (F.col("session_start") > F.min("session_start").over(session_window)),
        }
    )
    return merged_df.filter("changed AND (opens OR absorbed)").select(*_SESSION_COLUMNS)


def stream_customer_sessions(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return all customer sessions, including open ones, with first and last sale times and event counts."""
    sessions_df = replay(spark, location, output, start_sessions).table(SESSIONS)
    return sessions_df.filter("event_count > 0").select(*_SESSION_COLUMNS)


def _preaggregate_events(events_df: DataFrame) -> DataFrame:
    """Aggregate events per customer and 30-minute bucket, since such events always share a session."""
    grouped_events = events_df.groupBy(
        "customer_id", time_bucket("sold_at", SESSION_GAP)
    )
    return grouped_events.agg(
        F.min("sold_at").alias("session_start"),
        F.max("sold_at").alias("session_end"),
        F.count("*").alias("event_count"),
    ).select(*_SESSION_COLUMNS)
