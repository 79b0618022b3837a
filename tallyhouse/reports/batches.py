"""Batch run reports: counters, data quality results and per-document outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import micros_between
from tallyhouse.model import BATCH_RUNS, BRONZE, CHECK_RESULTS, REJECTED, SILVER
from tallyhouse.operators.merge import union_by_name
from tallyhouse.quality.checks import CHECKS, RESULT_COLUMNS, run_checks
from tallyhouse.sources import progress
from tallyhouse.sources.warehouse import Snapshot, read_tables


def latest_batch_status(spark: SparkSession, location: str) -> DataFrame:
    """Return the status, counters and duration of the most recently started batch."""
    runs = read_tables(spark, location).table(BATCH_RUNS)
    latest_run = runs.orderBy(F.desc("started_at"), F.desc("batch_id")).limit(1)
    elapsed = micros_between("started_at", "finished_at").alias("elapsed_micros")
    return latest_run.select("batch_id", "status", *progress.COUNTERS, elapsed)


def latest_batch_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Run the fifteen checks on the latest batch loaded into the star schema, numbering them by layer and name."""
    snapshot = read_tables(spark, location)
    results = run_checks(snapshot, progress.batch_ids(snapshot, progress.LOADED)[-1:])
    return results.select(_line_no(), *RESULT_COLUMNS).sortWithinPartitions("line_no")


def recorded_checks(snapshot: Snapshot, latest_only: bool = False) -> DataFrame:
    """Return the check results recorded at load time, for all batches or only the most recently started.

    ``run_no`` numbers the batches by start time, and ``line_no`` numbers a batch's checks by layer and name.
    """
    batch_ids = progress.batch_ids(snapshot)
    run_no = (
        F.array_position(F.lit(batch_ids).cast("array<string>"), F.col("batch_id"))
        .cast("int")
        .alias("run_no")
    )
    results = snapshot.table(CHECK_RESULTS, batch_ids[-1:] if latest_only else None)
    return results.select(run_no, _line_no(), *RESULT_COLUMNS, "created_at")


def with_current_findings(recorded: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Rerun the checks and add the current failure count as ``failed_now``.

    It can differ from the recorded count once a later batch has overwritten facts.
    """
    current = run_checks(snapshot).selectExpr(
        "batch_id", "check_name", "failed_count AS failed_now"
    )
    return recorded.join(current, ["batch_id", "check_name"], "left").select(
        *recorded.columns, "failed_now"
    )


def landed_documents(snapshot: Snapshot, batch_id: str) -> DataFrame:
    """Return each bronze document in a batch with its payload, validation outcome and source."""
    batch_ids = [batch_id]
    outcomes = union_by_name(
        [
            snapshot.table(SILVER, batch_ids).select(
                "bronze_id", "order_id", "sold_at"
            ),
            snapshot.table(REJECTED, batch_ids).select("bronze_id", "reject_reason"),
        ]
    )
    database = (
        snapshot.table(BATCH_RUNS, batch_ids)
        .select("source_database")
        .scalar()
        .alias("source_database")
    )
    documents = snapshot.table(BRONZE, batch_ids).join(outcomes, "bronze_id", "left")
    return documents.select(
        "mongo_id",
        "payload",
        "payload_hash",
        "reject_reason",
        "order_id",
        "sold_at",
        database,
        "source_collection",
    )


def _line_no() -> Column:
    names = [
        check.name
        for check in sorted(CHECKS, key=lambda check: (check.layer, check.name))
    ]
    return (
        F.array_position(F.lit(names), F.col("check_name")).cast("int").alias("line_no")
    )
