"""Reports that list the rows failing data quality checks, for troubleshooting and repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import net_amount
from tallyhouse.functions.json_text import fingerprint
from tallyhouse.functions.text import is_blank, concat_matching_names
from tallyhouse.model import BRONZE, FACTS, SILVER
from tallyhouse.quality import faults
from tallyhouse.sources import progress
from tallyhouse.sources.warehouse import read_tables


def dq_duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Report duplicate document ids within a bronze batch and duplicate order ids within a silver batch."""
    snapshot = read_tables(spark, location)

    def find_duplicates(
        layer: str, table: str, key_col: str, row_id_col: str
    ) -> DataFrame:
        return (
            snapshot.table(table)
            .groupBy(
                F.lit(layer).alias("layer"),
                "batch_id",
                F.col(key_col).alias("key_value"),
            )
            .agg(
                F.count("*").alias("copies"),
                (F.count("*") - 1).alias("excess"),
                F.min(row_id_col).alias("first_id"),
                F.max(row_id_col).alias("last_id"),
            )
            .filter("excess > 0")
        )

    bronze_duplicates = find_duplicates("bronze", BRONZE, "mongo_id", "bronze_id")
    return bronze_duplicates.unionByName(
        find_duplicates("silver", SILVER, "order_id", "silver_id")
    )


def dq_invalid_silver_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per blank required field or out-of-range value in the silver layer."""
    violations = concat_matching_names(
        {**faults.blank_fields(), **faults.values_out_of_range()}
    )
    invalid_rows = (
        read_tables(spark, location)
        .table(SILVER)
        .withColumn("faults", violations)
        .filter("faults <> ''")
    )
    return invalid_rows.select(
        "silver_id",
        F.explode(F.split("faults", ",")).alias("fault"),
        "batch_id",
        "order_id",
    )


def dq_missing_facts(spark: SparkSession, location: str) -> DataFrame:
    """Report silver rows in loaded batches that no fact references, with the ``cause``.

    'superseded' is expected: a later load of the order overwrote the fact. 'absent' means the fact
    is missing, and 'mislinked' means it exists with stale, incorrect or missing lineage.
    """
    snapshot = read_tables(spark, location)
    facts = snapshot.table(FACTS)
    unmatched = faults.rows_without_fact(
        snapshot.table(SILVER, progress.batch_ids(snapshot, progress.LOADED)), facts
    )
    fact_lineage = facts.selectExpr(
        "order_id", "silver_id AS fact_silver_id", "true AS has_fact"
    )
    cause = (
        F.when(F.isnull("has_fact"), "absent")
        .when(F.col("fact_silver_id") > F.col("silver_id"), "superseded")
        .otherwise("mislinked")
    )
    joined = unmatched.join(fact_lineage, "order_id", "left")
    return joined.select(
        "silver_id", "batch_id", "order_id", cause.alias("cause"), "fact_silver_id"
    )


def dq_orphan_facts(spark: SparkSession, location: str) -> DataFrame:
    """Report facts with orphaned dimension keys, and the net amount that inner joins would drop from reports."""
    snapshot = read_tables(spark, location)
    orphans = faults.with_missing_dimensions(snapshot.table(FACTS), snapshot).filter(
        "missing_dimensions <> ''"
    )
    return orphans.select(
        "order_id",
        "batch_id",
        "missing_dimensions",
        F.size(F.split("missing_dimensions", ",")).alias("missing_count"),
        net_amount().alias("net_amount"),
    )


def payload_hash_verify(spark: SparkSession, location: str) -> DataFrame:
    """Report bronze documents whose stored hash is blank or does not match their payload."""
    hashed = (
        read_tables(spark, location)
        .table(BRONZE)
        .withColumn("actual_hash", fingerprint("payload"))
    )
    problem = F.when(is_blank("payload_hash"), "blank").otherwise("mismatch")
    mismatches = hashed.filter("payload_hash <> actual_hash")
    return mismatches.select(
        "bronze_id", "batch_id", "payload_hash", "actual_hash", problem.alias("problem")
    )
