"""Ingest and validate streaming documents. Deduplication state holds one ``doc_seq`` per version seen."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.cleaning import strict
from tallyhouse.functions.amounts import net_amount
from tallyhouse.functions.json_text import canonical_json, fingerprint
from tallyhouse.model import ORDER_COLUMNS
from tallyhouse.operators.merge import union_by_name
from tallyhouse.sources.documents import document_id
from tallyhouse.sources.warehouse import Snapshot, Transaction, Warehouse
from tallyhouse.streaming.increments import commit_increments, replay

LANDED = "bronze_arrivals"
CLEAN = "clean_arrivals"
QUARANTINE = "rejected_arrivals"

_ORIGIN_COLUMNS = {"doc_seq": "bigint", "mongo_id": "string", "written_at": "timestamp"}
_LANDED_COLUMNS = {
    **_ORIGIN_COLUMNS,
    "payload": "string",
    "payload_hash": "string",
    "batch_id": "string",
    "extracted_at": "timestamp",
}


def start_landing(
    documents: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each document version once as canonical JSON with its hash, using one batch id per micro-batch."""

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        batch_id = str(uuid.uuid4())
        bronze_df = batch_df.withColumn(
            "payload", canonical_json("payload")
        ).withColumns(
            {
                "mongo_id": document_id(),
                "payload_hash": fingerprint("payload"),
                "batch_id": F.lit(batch_id),
                "extracted_at": F.current_timestamp(),
            }
        )
        tx.define(LANDED, _LANDED_COLUMNS)
        tx.append(LANDED, bronze_df, [batch_id])

    def get_committed_keys(snapshot: Snapshot) -> DataFrame:
        return snapshot.table(LANDED).select("doc_seq")

    deduplicated_df = documents.dropDuplicates(["doc_seq"])
    return commit_increments(
        deduplicated_df,
        warehouse,
        "landing",
        write_batch,
        every=every,
        recorded=get_committed_keys,
    )


def start_routing(
    documents: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Validate each document version and append it once to either the clean or the quarantine table."""

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        tx.define(CLEAN, {**_ORIGIN_COLUMNS, **ORDER_COLUMNS})
        tx.define(
            QUARANTINE,
            {**_ORIGIN_COLUMNS, "order_id": "string", "reject_reason": "string"},
        )
        validated_df = strict.judge_orders(batch_df).withColumn("route", strict.route())
        tx.route(validated_df, {"clean": CLEAN, "rejected": QUARANTINE})

    def get_committed_keys(snapshot: Snapshot) -> DataFrame:
        return union_by_name(
            snapshot.table(name).select("doc_seq") for name in (CLEAN, QUARANTINE)
        )

    deduplicated_df = documents.dropDuplicates(["doc_seq"])
    return commit_increments(
        deduplicated_df,
        warehouse,
        "routing",
        write_batch,
        every=every,
        recorded=get_committed_keys,
    )


def stream_bronze_ingest(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return every document version with its payload hash, ingested exactly once despite redeliveries."""
    return (
        replay(spark, location, output, start_landing)
        .table(LANDED)
        .select(*_ORIGIN_COLUMNS, "payload_hash")
    )


def stream_validate_and_route(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return each version's route: 'clean' with its sale time and net amount, or 'rejected' with the reason."""
    snapshot = replay(spark, location, output, start_routing)
    clean_df = snapshot.table(CLEAN).withColumns(
        {"route": F.lit("clean"), "net_amount": net_amount()}
    )
    rejected_df = snapshot.table(QUARANTINE).withColumn("route", F.lit("rejected"))
    return union_by_name([clean_df, rejected_df]).select(
        "doc_seq", "route", "reject_reason", "order_id", "sold_at", "net_amount"
    )
