"""Read batch processing status from the audit table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import BATCH_RUNS, BRONZE, SILVER
from tallyhouse.sources.warehouse import Snapshot

COUNTERS = (
    "extracted_count",
    "silver_accepted_count",
    "silver_rejected_count",
    "gold_loaded_count",
)

# Batch states, expressed as SQL predicates on the audit table.
LANDED = "bronze_completed_at IS NOT NULL"
CLEANED = "silver_completed_at IS NOT NULL"
LOADED = "gold_completed_at IS NOT NULL"
AWAITING_SILVER = "silver_completed_at IS NULL"
AWAITING_GOLD = "gold_completed_at IS NULL"
AWAITING_FINAL_STATUS = f"{LOADED} AND finished_at IS NULL"
# Key in the snapshot notes that lists the batches withdrawn from the star schema.
WITHDRAWN = "withdrawn batches"


def batch_ids(
    tables: Snapshot, state: str = "true", candidate_ids: Sequence[str] | None = None
) -> list[str]:
    """Return the ids of the batches in the given state, oldest first.

    Only one id per run is collected, regardless of data volume. Used as literals, the ids let later
    scans prune the directories and row groups of all other batches.
    """
    runs = (
        tables.table(BATCH_RUNS, candidate_ids)
        .filter(state)
        .select(F.unix_micros("started_at"), "batch_id")
    )
    return [batch_id for _, batch_id in sorted(runs.collect())]


def active_batches(tables: Snapshot) -> list[str]:
    """Return the ids of the batches loaded into the star schema and not withdrawn."""
    return [
        batch_id
        for batch_id in batch_ids(tables, LOADED)
        if batch_id not in tables.notes.get(WITHDRAWN, [])
    ]


def pending_rows(tables: Snapshot) -> DataFrame:
    """Return the silver rows of the batches not yet loaded into the star schema."""
    return tables.table(SILVER, batch_ids(tables, AWAITING_GOLD))


def last_landed_rows(tables: Snapshot) -> DataFrame:
    """Return the bronze rows of the latest landed batch, which is the most recent snapshot of the source."""
    return tables.table(BRONZE, batch_ids(tables, LANDED)[-1:])
