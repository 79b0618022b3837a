"""Erase customer names and contact details while preserving their sales and all lineage.

A warehouse never deletes files and its old versions remain readable, so committing a new version is not
enough. Erasure writes a new warehouse with no history. Cut readers and jobs over, then delete the old one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cleaning.document import with_string_fields
from tallyhouse.functions.json_text import edited_json, fingerprint
from tallyhouse.model import BRONZE, CUSTOMER, SILVER, SOURCE
from tallyhouse.operators.execution import repartition_small_scan
from tallyhouse.operators.joins import semi_join, anti_join
from tallyhouse.operators.merge import union_by_name
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.skew import salted_join
from tallyhouse.plans.backup import copy_warehouse
from tallyhouse.sources.warehouse import (
    Snapshot,
    Warehouse,
    output_warehouse,
    read_tables,
)

# Replacement values for erased PII, keyed by the field name used in both the dimension and the documents.
ERASED_VALUES = {"customer_name": "(erased)", "phone_number": None, "email": None}


def erase_customers(origin: Snapshot, target: Warehouse, customers: DataFrame) -> None:
    """Write a new warehouse with PII redacted for each ``customer_id`` in ``customers``, which can be any size.

    Redacts their dimension rows, silver rows and the bronze payloads that reference them. The payload
    hash is recomputed for those bronze rows and the silver rows derived from them. Other tables are
    copied unchanged. The operation is idempotent.
    """
    erased_ids = materialize(
        customers.select(F.col("customer_id").cast("string")).distinct()
    )
    matched_df = materialize(
        salted_join(
            materialize(_bronze_with_customer_id(origin)),
            erased_ids,
            "customer_id",
            "bronze_id",
        )
    )

    bronze_df = origin.table(BRONZE)
    redacted_payload = edited_json(
        "payload",
        lambda document: {**document, "customer": document["customer"] | ERASED_VALUES},
    )
    redacted_bronze = semi_join(bronze_df, matched_df, ["bronze_id"]).withColumn(
        "payload", redacted_payload
    )
    redacted_bronze = materialize(
        redacted_bronze.withColumn("payload_hash", fingerprint("payload"))
    )

    silver_df = _redact_customer_rows(
        origin.table(SILVER),
        erased_ids,
        {CUSTOMER.attributes[name]: value for name, value in ERASED_VALUES.items()},
    )
    silver_df = silver_df.join(
        redacted_bronze.selectExpr("bronze_id", "payload_hash AS new_hash"),
        "bronze_id",
        "left",
    )
    redacted_tables = {
        BRONZE: anti_join(bronze_df, matched_df, ["bronze_id"]).unionByName(
            redacted_bronze
        ),
        SILVER: silver_df.withColumn(
            "payload_hash", F.coalesce("new_hash", "payload_hash")
        ),
        CUSTOMER.table: _redact_customer_rows(
            origin.table(CUSTOMER.table), erased_ids, ERASED_VALUES
        ),
    }
    copy_warehouse(origin, target, redacted_tables)


def find_customers_missing_from_source(
    snapshot: Snapshot, documents: DataFrame
) -> DataFrame:
    """Return the dimension's ``customer_id`` values that no source document references."""
    source_ids = (
        with_string_fields(documents.select("payload"), "customer_id")
        .select("customer_id")
        .distinct()
    )
    return (
        snapshot.table(CUSTOMER.table)
        .join(source_ids, "customer_id", "left_anti")
        .select("customer_id")
        .distinct()
    )


def customer_erasure(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Erase customers missing from the source and return all resulting customer, silver and bronze rows."""
    origin = read_tables(spark, location)
    target = output_warehouse(spark, output)
    erased_ids = materialize(
        find_customers_missing_from_source(
            origin, repartition_small_scan(origin.table(SOURCE))
        )
    )
    erase_customers(origin, target, erased_ids)

    snapshot = target.snapshot()
    pii_cols = [F.col(CUSTOMER.attributes[name]).alias(name) for name in ERASED_VALUES]
    table_reports = [
        _to_report_rows(
            CUSTOMER.table, snapshot.table(CUSTOMER.table), CUSTOMER.key, *ERASED_VALUES
        ),
        _to_report_rows(
            SILVER, snapshot.table(SILVER), "silver_id", *pii_cols, "payload_hash"
        ),
        _to_report_rows(
            BRONZE,
            materialize(_bronze_with_customer_id(snapshot, "payload_hash")),
            "bronze_id",
            "payload_hash",
        ),
    ]
    report_df = salted_join(
        union_by_name(table_reports),
        erased_ids.withColumn("erased", F.lit(True)),
        "customer_id",
        "row_id",
        how="left",
    )
    is_erased = F.isnotnull("erased").alias("erased")
    return report_df.select(
        "table_name", "row_id", "customer_id", is_erased, *ERASED_VALUES, "payload_hash"
    )


def _bronze_with_customer_id(snapshot: Snapshot, *columns: str) -> DataFrame:
    """Return each bronze row with the ``customer_id`` extracted from its payload, if present."""
    bronze_df = repartition_small_scan(
        snapshot.table(BRONZE).select("bronze_id", "payload", *columns)
    )
    return with_string_fields(bronze_df, "customer_id").drop("payload")


def _redact_customer_rows(
    df: DataFrame, erased_ids: DataFrame, replacements: dict[str, str | None]
) -> DataFrame:
    redacted_cols = {
        name: F.lit(value).cast("string") for name, value in replacements.items()
    }
    return anti_join(df, erased_ids, ["customer_id"]).unionByName(
        semi_join(df, erased_ids, ["customer_id"]).withColumns(redacted_cols)
    )


def _to_report_rows(
    table_name: str, df: DataFrame, row_id_col: str, *columns: Column | str
) -> DataFrame:
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.col(row_id_col).alias("row_id"),
        "customer_id",
        *columns,
    )
