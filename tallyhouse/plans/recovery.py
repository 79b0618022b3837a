"""Resume interrupted batches, and use fault injection to inspect the warehouse state after a crash."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import net_amount, coalesce_zero, row_count
from tallyhouse.model import (
    BATCH_RUNS,
    BRONZE,
    DIMENSIONS,
    FACTS,
    REJECTED,
    SILVER,
    SOURCE,
)
from tallyhouse.operators.merge import union_by_name
from tallyhouse.plans import audit, gold, silver, star, verdicts
from tallyhouse.plans.batch import run_batch
from tallyhouse.sources import progress
from tallyhouse.sources.warehouse import Transaction, Warehouse, branch

log = logging.getLogger(__name__)

# Exceeds the audit table's message length limit, so the injected fault also exercises truncation.
INJECTED_FAULT_MESSAGE = "gold-write-failed;" * 200


def resume_batches(warehouse: Warehouse) -> list[str]:
    """Run the remaining stages of every batch that reached bronze but not gold, and return their IDs.

    Equivalent to resuming them sequentially, oldest first, but the star schema is rewritten only once.
    On failure they are retried individually, so one failing batch does not block the rest. Like any
    load, a resumed batch overwrites its orders' facts, so resume before running a newer batch.
    """
    interrupted_ids = progress.batch_ids(
        warehouse.snapshot(), f"{progress.LANDED} AND {progress.AWAITING_GOLD}"
    )
    attempt_queue = [interrupted_ids] if interrupted_ids else []
    while attempt_queue:
        batch_ids = attempt_queue.pop(0)
        try:
            silver.clean_batches(warehouse, batch_ids)
            with warehouse.transaction() as tx:
                _load_batches_in_order(tx, batch_ids)
        except Exception as error:
            log.exception("Could not resume %s", ", ".join(batch_ids))
            if len(batch_ids) == 1:
                audit.mark_failed(warehouse, batch_ids, error)
            else:
                attempt_queue = [[batch_id] for batch_id in batch_ids]
    return interrupted_ids


def batch_resume_after_stop(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Resume interrupted batches and return each one's resume stage, final status and fact totals."""
    warehouse = branch(spark, location, output)
    awaiting_silver_ids = progress.batch_ids(
        warehouse.snapshot(), progress.AWAITING_SILVER
    )
    resumed_ids = resume_batches(warehouse)
    snapshot = warehouse.snapshot()
    facts_by_batch = snapshot.table(FACTS, resumed_ids).groupBy("batch_id")
    batch_totals = facts_by_batch.agg(
        F.count("*").alias("facts"), F.sum(net_amount()).alias("net")
    )
    return (
        snapshot.table(BATCH_RUNS, resumed_ids)
        .join(batch_totals, "batch_id", "left")
        .select(
            "batch_id",
            F.when(F.col("batch_id").isin(awaiting_silver_ids), "silver")
            .otherwise("gold")
            .alias("resumed_at"),
            "silver_accepted_count",
            "silver_rejected_count",
            "gold_loaded_count",
            coalesce_zero("facts").alias("facts_held"),
            coalesce_zero("net").alias("net_amount"),
            "status",
        )
    )


def _load_batches_in_order(tx: Transaction, batch_ids: Sequence[str]) -> None:
    """Load the batches together, but validate each against the facts it would have had right after its own load."""
    silver_df = tx.table(SILVER, batch_ids).withColumn(
        "turn", _batch_position(batch_ids)
    )
    existing_facts = tx.table(FACTS, batch_ids)
    gold.apply_rows(
        tx,
        silver_df.withColumn("precedence", F.struct("turn", "silver_id")),
        "precedence",
        batch_ids,
    )

    batch_facts = star.build_facts(
        star.with_calendar(silver_df),
        star.read_dimensions(tx),
        "silver_id",
        per=["batch_id", "order_id"],
    )
    # Existing facts may reference a batch that is not loaded yet. They count until a batch overwrites them.
    first_overwrites = silver_df.groupBy("order_id").agg(
        F.min("turn").alias("replaced_at")
    )
    retained_facts = existing_facts.join(first_overwrites, "order_id", "left").filter(
        F.isnull("replaced_at") | (F.col("replaced_at") > _batch_position(batch_ids))
    )
    verdicts.judge_batches(
        tx,
        batch_ids,
        facts=tx.stage(
            union_by_name([batch_facts, retained_facts]).select(*existing_facts.columns)
        ),
    )


def _batch_position(batch_ids: Sequence[str]) -> Column:
    return F.array_position(F.lit(list(batch_ids)), F.col("batch_id"))


class InjectedFault(RuntimeError):
    """Raised deliberately to simulate a crash."""


class _FailingFactsTransaction(Transaction):
    def replace(self, name: str, df: DataFrame) -> DataFrame:
        if name == FACTS:
            raise InjectedFault(INJECTED_FAULT_MESSAGE)
        return super().replace(name, df)


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that injects a worst-case failure: after writing the dimensions but before the facts."""

    transaction_type = _FailingFactsTransaction


def batch_failure_rollback(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Simulate a crash in the gold stage and report the warehouse state visible to readers afterwards.

    The batch's bronze and silver rows should be committed, the audit row should record the error, and
    the star schema should be unchanged.
    """
    warehouse = branch(spark, location, output)
    previous_batch_ids = progress.batch_ids(warehouse.snapshot())
    with suppress(InjectedFault):
        run_batch(
            FaultInjectingWarehouse(spark, warehouse.folder.uri),
            warehouse.table(SOURCE),
        )

    snapshot = warehouse.snapshot()
    new_batch_ids = [
        batch_id
        for batch_id in progress.batch_ids(snapshot)
        if batch_id not in previous_batch_ids
    ]
    dimension_rows = union_by_name(
        snapshot.table(dimension.table).select() for dimension in DIMENSIONS
    )
    return snapshot.table(BATCH_RUNS, new_batch_ids).select(
        "status",
        "error_message",
        *(
            F.isnotnull(f"{stage}_completed_at").alias(f"{stage}_done")
            for stage in ("bronze", "silver", "gold")
        ),
        F.isnotnull("finished_at").alias("finished"),
        "extracted_count",
        "gold_loaded_count",
        row_count(snapshot.table(BRONZE, new_batch_ids)).alias("bronze_rows"),
        row_count(snapshot.table(SILVER, new_batch_ids)).alias("clean_rows"),
        row_count(snapshot.table(REJECTED, new_batch_ids)).alias("rejected_rows"),
        row_count(snapshot.table(FACTS)).alias("fact_rows"),
        row_count(dimension_rows).alias("dimension_rows"),
    )
