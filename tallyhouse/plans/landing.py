"""Maintain the landing collection: one full document per order ID, ready to use as a batch source."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.document import with_string_fields
from tallyhouse.model import (
    DOCUMENT_COLUMNS,
    LANDING,
    LANDING_UNKEYED,
    LOAD_TEST_PREFIX,
    SOURCE,
    TABLES,
)
from tallyhouse.operators.execution import repartition_small_scan
from tallyhouse.operators.merge import union_by_name
from tallyhouse.sources import progress
from tallyhouse.sources.warehouse import Snapshot, Warehouse, branch

log = logging.getLogger(__name__)

_LANDING_STARTED = "landing started"


class BulkWriteResult(NamedTuple):
    """The updated collection, with an ``action`` per document, and the number of documents written."""

    collection: DataFrame
    written: int


def replace_documents(
    warehouse: Warehouse,
    documents: DataFrame,
    prefix: str = LOAD_TEST_PREFIX,
    reset: bool = False,
) -> BulkWriteResult:
    """Upsert documents by order ID, fully replacing each existing document with the latest version.

    With ``reset``, existing orders whose ID starts with ``prefix`` are deleted first. A replaced document
    keeps its document ID. Documents without a string order ID are routed to the unkeyed table.
    """
    if reset and not prefix:
        raise ValueError("An empty prefix would clear the whole collection")
    with warehouse.transaction() as tx:
        existing_df = _stored_documents(tx)
        if reset:
            existing_df = existing_df.filter(
                F.isnull("order_id") | ~F.col("order_id").startswith(prefix)
            )
        incoming_df = with_string_fields(
            documents.select(*DOCUMENT_COLUMNS), "order_id"
        )
        tx.recreate(LANDING, TABLES[LANDING])
        written_df = tx.route(
            _merge(existing_df, incoming_df),
            {"keyed": LANDING, "unkeyed": LANDING_UNKEYED},
        )
        tx.notes[_LANDING_STARTED] = True
    collection = written_df.filter("route = 'keyed'").select(
        "order_id", "action", "mongo_id", "payload"
    )
    result = BulkWriteResult(collection, collection.filter("action <> 'kept'").count())
    log.info("Wrote %d documents to the landing collection", result.written)
    return result


def landing_replace_by_key(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    prefix: str = LOAD_TEST_PREFIX,
    reset: bool = True,
) -> DataFrame:
    """Delete previous load-test orders, upsert the source documents, and return the landing collection."""
    warehouse = branch(spark, location, output)
    return replace_documents(
        warehouse, repartition_small_scan(warehouse.table(SOURCE)), prefix, reset
    ).collection


def _stored_documents(snapshot: Snapshot) -> DataFrame:
    """Read the landing collection, falling back to the last ingested bronze rows if it was never written."""
    if _LANDING_STARTED in snapshot.notes or snapshot.has_files(LANDING):
        return snapshot.table(LANDING)
    bronze_df = progress.last_landed_rows(snapshot).selectExpr(
        "bronze_id AS doc_seq", "mongo_id", "extracted_at AS written_at", "payload"
    )
    return with_string_fields(repartition_small_scan(bronze_df), "order_id")


def _merge(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge to one row per order ID. Unkeyed documents each keep a row, to avoid a single null-key group."""
    combined_df = union_by_name(
        [
            existing_df.withColumn("incoming", F.lit(False)),
            incoming_df.withColumn("incoming", F.lit(True)),
        ]
    )
    merged_df = combined_df.groupBy(
        "order_id", F.expr("if(order_id IS NULL, (incoming, doc_seq), NULL)")
    ).agg(
        F.expr(
            "max_by((doc_seq, written_at, shard_key, payload), (incoming, doc_seq)) AS survivor"
        ),
        F.expr("max_by(mongo_id, (NOT incoming, doc_seq)) AS mongo_id"),
        F.when(F.every("incoming"), "inserted")
        .when(F.some("incoming"), "replaced")
        .otherwise("kept")
        .alias("action"),
    )
    route = F.when(F.isnull("order_id"), "unkeyed").otherwise("keyed")
    return merged_df.select(
        "order_id", "mongo_id", "survivor.*", "action", route.alias("route")
    )
