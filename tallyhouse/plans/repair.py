"""Repair the star schema using the silver rows it was loaded from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import concat_matching_names
from tallyhouse.model import (
    ADDRESS,
    CUSTOMER,
    FACTS,
    MEASURE_FIELDS,
    PAYMENT,
    PRODUCT,
    RETAILER,
    SILVER,
    TABLES,
)
from tallyhouse.operators.joins import anti_join
from tallyhouse.operators.merge import latest, union_by_name
from tallyhouse.plans import daily_sales, migration, star
from tallyhouse.quality.faults import with_missing_dimensions
from tallyhouse.sources import progress
from tallyhouse.sources.members import join_dimensions
from tallyhouse.sources.warehouse import Snapshot, Warehouse, branch

REPAIR_LOG = "fact_repairs"
ORPHANS = "orphaned_facts"

_COMPARED_COLUMNS = [
    name for name in TABLES[FACTS] if name not in ("order_id", "loaded_at")
]


def repair_star(warehouse: Warehouse) -> None:
    """Rebuild facts from silver, upsert those that are missing or differ, and insert missing dimension members.

    Confirmed facts keep their load time, and existing members are never updated. ``fact_repairs`` logs the
    outcome for each order with a source row. Facts without one are left unchanged, and ``orphaned_facts``
    lists those with dangling foreign keys for review. All changes are committed atomically.
    """
    with warehouse.transaction() as tx:
        migration.add_lineage_columns(tx)
        existing_facts = tx.table(FACTS)
        rebuilt_facts = star.load_dimensions_and_build_facts(
            tx, tx.stage(_get_latest_source_rows(tx)), "silver_id", overwrite=False
        )
        diff_df = tx.stage(
            _diff_facts(rebuilt_facts.select(*TABLES[FACTS]), existing_facts)
        )
        repaired_facts = diff_df.filter("action <> 'confirmed'")
        facts = tx.replace(
            FACTS,
            union_by_name(
                [
                    anti_join(existing_facts, repaired_facts, ["order_id"]),
                    repaired_facts,
                ]
            ),
        )

        tx.recreate(
            REPAIR_LOG,
            {"order_id": "string", "action": "string", "changed_fields": "string"},
        )
        tx.append(REPAIR_LOG, diff_df)
        tx.recreate(ORPHANS, {**TABLES[FACTS], "missing_dimensions": "string"})
        tx.append(
            ORPHANS,
            with_missing_dimensions(facts, tx).filter("missing_dimensions <> ''"),
        )
        daily_sales.follow_rewrite(tx)


def repair_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return every fact with the ``action`` and ``changed_fields`` from the latest repair."""
    orphaned_facts = snapshot.table(ORPHANS).select(
        "order_id", F.lit("orphaned").alias("action")
    )
    outcomes = union_by_name([snapshot.table(REPAIR_LOG), orphaned_facts])
    return (
        snapshot.table(FACTS)
        .join(outcomes, "order_id", "left")
        .fillna({"action": "unverified"})
    )


def star_repair(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Repair the star schema and report each fact as restored, corrected, confirmed, orphaned or unverified."""
    warehouse = branch(spark, location, output)
    repair_star(warehouse)
    snapshot = warehouse.snapshot()
    facts = join_dimensions(
        repair_outcomes(snapshot),
        snapshot,
        CUSTOMER,
        PRODUCT,
        RETAILER,
        ADDRESS,
        PAYMENT,
        how="left",
    )
    return facts.select(
        "order_id",
        "action",
        "changed_fields",
        *MEASURE_FIELDS,
        "date_key",
        "batch_id",
        "silver_id",
        "customer_id",
        "product_id",
        "retailer_id",
        "street",
        *PAYMENT.natural_key,
    )


def _get_latest_source_rows(snapshot: Snapshot) -> DataFrame:
    """Return each order's latest active silver row, unless its fact references a newer row missing from silver."""
    latest_df = latest(
        snapshot.table(SILVER, progress.active_batches(snapshot)),
        ["order_id"],
        "silver_id",
    )
    fact_lineage = snapshot.table(FACTS).selectExpr("order_id", "silver_id AS claimed")
    return (
        latest_df.join(fact_lineage, "order_id", "left")
        .filter("claimed IS NULL OR claimed <= silver_id")
        .drop("claimed")
    )


def _diff_facts(rebuilt_facts: DataFrame, existing_facts: DataFrame) -> DataFrame:
    joined_df = rebuilt_facts.join(
        existing_facts.select("order_id", F.struct(*_COMPARED_COLUMNS).alias("stored")),
        "order_id",
        "left",
    )
    changed_fields = concat_matching_names(
        {
            name: ~F.col(name).eqNullSafe(F.col("stored")[name])
            for name in _COMPARED_COLUMNS
        }
    )
    diff_df = joined_df.withColumn(
        "changed_fields",
        F.when(F.isnotnull("stored"), F.nullif(changed_fields, F.lit(""))),
    )
    action = (
        F.when(F.isnull("stored"), "restored")
        .when(F.isnull("changed_fields"), "confirmed")
        .otherwise("corrected")
    )
    return diff_df.withColumn("action", action).drop("stored")
