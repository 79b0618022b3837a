"""Trace the lineage of facts through silver to the raw bronze document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import first_matching_name
from tallyhouse.model import BRONZE, FACTS, MEASURE_FIELDS, SILVER
from tallyhouse.operators.merge import union_by_name
from tallyhouse.sources.warehouse import read_tables


def lineage_trace_order(
    spark: SparkSession, location: str, order_id: str = "ORD-1001"
) -> DataFrame:
    """Trace an order's fact to its silver row and bronze document. Returns no rows if the lineage is broken.

    Each step looks up one unique id and passes it to the next scan as a literal. Predicate pushdown can
    then skip Parquet row groups and pages using their statistics, whereas a join would read every payload.
    """
    snapshot = read_tables(spark, location)

    def lookup_parent_id(
        table: str, key_col: str, value: str | int | None, parent_id_col: str
    ) -> int | None:
        return (
            snapshot.table(table)
            .filter(F.col(key_col) == F.lit(value))
            .agg(F.max(parent_id_col))
            .first()[0]
        )

    silver_id = lookup_parent_id(FACTS, "order_id", order_id, "silver_id")
    bronze_id = lookup_parent_id(SILVER, "silver_id", silver_id, "bronze_id")
    bronze = snapshot.table(BRONZE).filter(F.col("bronze_id") == F.lit(bronze_id))
    return bronze.select(
        F.lit(order_id).alias("order_id"),
        F.lit(silver_id).cast("bigint").alias("silver_id"),
        "bronze_id",
        "mongo_id",
        "payload",
    )


def lineage_audit(spark: SparkSession, location: str) -> DataFrame:
    """Return every fact's upstream ids and a ``verdict`` naming the first failed lineage check, if any."""
    snapshot = read_tables(spark, location)
    sale_struct = F.struct("order_id", *MEASURE_FIELDS)
    bronze = snapshot.table(BRONZE).selectExpr(
        "bronze_id", "mongo_id", "batch_id AS bronze_batch"
    )
    silver = snapshot.table(SILVER).select(
        "silver_id",
        "bronze_id",
        F.col("batch_id").alias("silver_batch"),
        sale_struct.alias("clean_sale"),
    )
    failure_conditions = {
        "silver_missing": F.isnull("silver_batch"),
        "bronze_missing": F.isnull("bronze_batch"),
        "values_differ": sale_struct != F.col("clean_sale"),
        "batch_differs": F.expr(
            "NOT (batch_id <=> silver_batch AND silver_batch = bronze_batch)"
        ),
    }
    # Facts without lineage bypass the join to avoid skew on the null join key.
    facts = snapshot.table(FACTS)
    traced = (
        facts.filter("silver_id IS NOT NULL")
        .join(silver.join(bronze, "bronze_id", "left"), "silver_id", "left")
        .withColumn(
            "verdict", F.coalesce(first_matching_name(failure_conditions), F.lit("ok"))
        )
        .select("order_id", "silver_id", "bronze_id", "mongo_id", "verdict")
    )
    return union_by_name(
        [
            traced,
            facts.filter("silver_id IS NULL").selectExpr(
                "order_id", "'no_lineage' AS verdict"
            ),
        ]
    )
