"""Load source documents directly into the star schema using the lenient cleaning rules.

No bronze or silver rows are written, so the facts have no lineage. Rejected documents are stored in
full in a dead-letter table, and each job is recorded in a dedicated audit table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.lenient import repair_orders
from tallyhouse.model import (
    CUSTOMER,
    DEAD_LETTERS,
    FACT_COLUMNS,
    FACTS,
    JOB_AUDIT,
    MEASURE_FIELDS,
    ORDER_COLUMNS,
    PRODUCT,
    RETAILER,
    SOURCE_COLLECTION,
    SOURCE_DATABASE,
    TABLES,
)
from tallyhouse.operators.execution import run_concurrently
from tallyhouse.operators.merge import single_row, update_where
from tallyhouse.operators.numbering import assign_surrogate_keys
from tallyhouse.plans import daily_sales, star
from tallyhouse.sources.documents import stored_documents
from tallyhouse.sources.members import join_dimensions
from tallyhouse.sources.warehouse import Transaction, Warehouse, output_warehouse

SOURCE_SYSTEM = f"{SOURCE_DATABASE}.{SOURCE_COLLECTION}"
_DEAD_LETTER_COLUMNS = (
    "doc_seq",
    "stage",
    "failed_field",
    "record_data",
    "error_message",
)


@dataclass
class Job:
    """State of a running job: its transaction and the counts to record in its audit row."""

    tx: Transaction
    job_id: int
    records_processed: int = 0
    error_count: int = 0


def load_directly(
    warehouse: Warehouse, documents: DataFrame, source_system: str = SOURCE_SYSTEM
) -> Job:
    """Repair and load documents in ``doc_seq`` order, routing unrepairable ones to the dead-letter table."""
    with audited_job(warehouse, "direct_load") as job:
        validated_df = job.tx.stage(
            _repair_and_validate(documents).select(
                *_DEAD_LETTER_COLUMNS, *ORDER_COLUMNS
            )
        )
        valid_orders = validated_df.filter("stage IS NULL")
        daily_sales.follow_load(job.tx, valid_orders, "doc_seq")
        run_concurrently(
            warehouse.spark,
            lambda: star.load_star(job.tx, valid_orders, "doc_seq"),
            lambda: _write_dead_letters(job, validated_df, source_system),
        )
    return job


def collect_dead_letters(
    warehouse: Warehouse, documents: DataFrame, source_system: str = SOURCE_SYSTEM
) -> Job:
    """Write documents that ``load_directly`` would reject to the dead-letter table, without loading the rest."""
    with audited_job(warehouse, "dead_letter_screening") as job:
        _write_dead_letters(
            job,
            job.tx.stage(_repair_and_validate(documents).select(*_DEAD_LETTER_COLUMNS)),
            source_system,
        )
    return job


@contextmanager
def audited_job(warehouse: Warehouse, job_name: str) -> Iterator[Job]:
    """Record a job as RUNNING, then commit its writes with SUCCESS, or roll them back and record FAILED."""
    with warehouse.transaction() as tx:
        job_id = tx.reserve_ids(JOB_AUDIT, "job_id", 1) + 1
        job_metadata = {
            "job_id": job_id,
            "job_name": job_name,
            "start_time": F.current_timestamp(),
        }
        audit_values = {
            **job_metadata,
            "status": "RUNNING",
            "records_processed": 0,
            "error_count": 0,
        }
        tx.append(JOB_AUDIT, single_row(warehouse.spark, audit_values))
    try:
        with warehouse.transaction() as tx:
            job = Job(tx, job_id)
            yield job
            _finalize_job(job, "SUCCESS")
    except Exception:
        with warehouse.transaction() as tx:
            _finalize_job(Job(tx, job_id), "FAILED")
        raise


def lenient_warehouse_load(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build a star schema without lineage directly from the source and return its facts."""
    warehouse = output_warehouse(spark, output)
    warehouse.create({**TABLES, FACTS: FACT_COLUMNS})
    load_directly(warehouse, stored_documents(spark, location))
    snapshot = warehouse.snapshot()
    return join_dimensions(
        snapshot.table(FACTS), snapshot, CUSTOMER, PRODUCT, RETAILER
    ).select(
        "order_id",
        "date_key",
        *MEASURE_FIELDS,
        "customer_id",
        "customer_name",
        "product_id",
        "retailer_id",
    )


def lenient_dead_letters(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Store and return the documents that the direct load rejects, with full payloads for repair and replay."""
    warehouse = output_warehouse(spark, output)
    job = collect_dead_letters(warehouse, stored_documents(spark, location))
    dead_letters = warehouse.table(DEAD_LETTERS).filter(F.col("job_id") == job.job_id)
    return dead_letters.select(*_DEAD_LETTER_COLUMNS, "job_id", "source_system")


def _repair_and_validate(documents: DataFrame) -> DataFrame:
    """Repair orders, annotating failures with a ``stage``, an error message and the payload as ``record_data``."""
    failed_stage = F.when(F.isnotnull("failed_field"), "transform").when(
        F.isnotnull("load_problem"), "load"
    )
    return repair_orders(documents).withColumns(
        {
            "stage": failed_stage,
            "record_data": F.when(
                failed_stage.isNotNull(), F.coalesce("payload", F.lit(""))
            ),
            "error_message": F.coalesce(
                F.concat("failed_field", F.lit(" cannot be read")), "load_problem"
            ),
        }
    )


def _write_dead_letters(job: Job, validated_df: DataFrame, source_system: str) -> None:
    dead_letters = (
        validated_df.filter("stage IS NOT NULL")
        .select(*_DEAD_LETTER_COLUMNS)
        .distinct()
    )
    enriched_df = dead_letters.withColumns(
        {
            "error_id": F.lit(None).cast("bigint"),
            "job_id": F.lit(job.job_id),
            "source_system": F.lit(source_system),
            "error_time": F.current_timestamp(),
        }
    )
    max_error_id = job.tx.highest(DEAD_LETTERS, "error_id")
    job.error_count = job.tx.append(
        DEAD_LETTERS,
        assign_surrogate_keys(enriched_df, "error_id", ["doc_seq"], max_error_id),
    ).count()
    job.records_processed = validated_df.select("doc_seq").distinct().count()


def _finalize_job(job: Job, status: str) -> None:
    audit_values = {
        "end_time": F.current_timestamp(),
        "status": status,
        "records_processed": job.records_processed,
        "error_count": job.error_count,
    }
    audit_df = update_where(
        job.tx.table(JOB_AUDIT), F.col("job_id") == job.job_id, audit_values
    )
    job.tx.replace(JOB_AUDIT, audit_df.coalesce(1))
