"""Change data capture and history compaction for batches that each copy the full source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json_text import canonical_json, fingerprint
from tallyhouse.model import BRONZE, DOCUMENT_COLUMNS, SOURCE
from tallyhouse.operators.execution import repartition_small_scan
from tallyhouse.operators.joins import bloom_semi_join
from tallyhouse.operators.merge import latest
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.sequences import SkewAwareWindow, id_chunk
from tallyhouse.operators.skew import find_hot_keys, salted_join
from tallyhouse.sources import progress
from tallyhouse.sources.warehouse import Warehouse, branch

INCREMENT = "source_increment"
HISTORY = "bronze_history"
HISTORY_COLUMNS = {
    "mongo_id": "string",
    "version_no": "bigint",
    "first_bronze_id": "bigint",
    "last_bronze_id": "bigint",
    "copies": "bigint",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "is_latest": "boolean",
    "payload": "string",
}


def capture_changes(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Compare the source with the latest bronze batch and write the new and changed documents.

    The increment has the source's columns, so load jobs can read it in place of the full source.
    Hashes are recomputed on both sides, since stored ones may be wrong. Returns every
    document's ``change_kind``. Documents without an id cannot be tracked and are ignored.
    """
    with warehouse.transaction() as tx:
        source = latest(documents.filter("mongo_id <> ''"), ["mongo_id"], "doc_seq")
        bronze = repartition_small_scan(progress.last_landed_rows(tx)).filter(
            "mongo_id <> ''"
        )
        previous_hashes = bronze.select(
            "mongo_id", "bronze_id", fingerprint(canonical_json("payload")).alias("was")
        )
        joined = source.join(
            latest(previous_hashes, ["mongo_id"], "bronze_id"), "mongo_id", "full"
        )
        # New documents have no previous hash to compare, so avoid sending their payloads to Python workers.
        current_hash = fingerprint(
            canonical_json(F.when(F.isnotnull("was"), F.col("payload")))
        )
        change_kind = (
            F.when(F.isnull("bronze_id"), "new")
            .when(F.isnull("doc_seq"), "deleted")
            .when(F.col("was") == current_hash, "unchanged")
            .otherwise("changed")
        )
        should_load = F.col("change_kind").isin("new", "changed")
        changes = joined.withColumn("change_kind", change_kind).withColumns(
            {
                "route": F.when(should_load, "load").otherwise("skip"),
                "payload": F.when(should_load, F.col("payload")),
            }
        )
        tx.recreate(INCREMENT, {**DOCUMENT_COLUMNS, "change_kind": "string"})
        written = tx.route(changes.drop("was"), {"load": INCREMENT})
        return written.select("mongo_id", "change_kind", "doc_seq", "bronze_id")


def document_versions(bronze: DataFrame) -> DataFrame:
    """Collapse consecutive loads of a document with the same payload into one row per version.

    Versions are detected from recomputed hashes. Only the first payload of each version is then fetched.
    """
    bronze = bronze.filter("mongo_id <> ''")
    hashes = materialize(
        bronze.select(
            "mongo_id",
            "bronze_id",
            "extracted_at",
            fingerprint("payload").alias("print"),
        )
    )
    window = SkewAwareWindow(
        "mongo_id",
        ["bronze_id"],
        id_chunk("bronze_id"),
        find_hot_keys(hashes, "mongo_id"),
    )
    aggregates = {
        "first_bronze_id": (F.min, "bronze_id"),
        "last_bronze_id": (F.max, "bronze_id"),
        "copies": (F.sum, F.lit(1)),
        "first_seen": (F.min, "extracted_at"),
        "last_seen": (F.max, "extracted_at"),
    }
    latest_ids = hashes.groupBy("mongo_id").agg(F.max("bronze_id").alias("newest"))
    runs = window.runs(hashes, ["print"], aggregates).drop("print")
    runs = materialize(
        salted_join(runs, latest_ids, "mongo_id", "version_no", window.hot)
    )
    payloads = bloom_semi_join(
        bronze.selectExpr("bronze_id AS first_bronze_id", "payload"),
        runs,
        ["first_bronze_id"],
    )
    # Force a sort-merge join: highly compressed payloads can look small enough to broadcast.
    versions = payloads.join(runs.hint("merge"), "first_bronze_id")
    return versions.withColumn("is_latest", F.expr("last_bronze_id = newest")).select(
        *HISTORY_COLUMNS
    )


def source_change_capture(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Classify each document as new, changed, unchanged or deleted, and write the increment to load."""
    warehouse = branch(spark, location, output)
    return capture_changes(warehouse, warehouse.table(SOURCE))


def bronze_history_compaction(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write a bronze history table with one payload per version instead of per batch, and return version metadata."""
    with branch(spark, location, output).transaction() as tx:
        tx.define(HISTORY, HISTORY_COLUMNS)
        return tx.replace(HISTORY, document_versions(tx.table(BRONZE))).drop("payload")
