"""Tests for the daily summary, purging, backups and key constraints."""

import shutil

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import net_amount
from tallyhouse.model import FACTS, LOAD_TEST_PREFIX
from tallyhouse.plans import backup, purge
from tallyhouse.quality.constraints import key_constraint_report
from tallyhouse.sources.warehouse import Warehouse, branch, read_tables
from tests.support import STORED_TABLES, assert_same_rows, by_key, records, write_tables


def recompute_order_totals(warehouse: Warehouse):
    facts_by_date = warehouse.table(FACTS).groupBy("date_key")
    return facts_by_date.agg(
        F.count("*").alias("orders"), F.sum(net_amount()).alias("net")
    )


def test_purge_is_idempotent_and_matches_prefix_literally(spark, awkward):
    warehouse = branch(spark, awkward)
    assert all(
        by_key(
            purge.purge_orders(warehouse, LOAD_TEST_PREFIX),
            "table_name",
            "rows_deleted",
        ).values()
    )
    for prefix in (LOAD_TEST_PREFIX, "OR_.%"):
        assert not any(
            by_key(
                purge.purge_orders(warehouse, prefix), "table_name", "rows_deleted"
            ).values()
        )
    with pytest.raises(ValueError):
        purge.purge_orders(warehouse, "")


def test_backup_is_complete_and_relocatable(spark, awkward, tmp_path):
    report = backup.warehouse_backup(spark, awkward, str(tmp_path / "backup"))
    assert by_key(report, "table_name", "verified") == dict.fromkeys(
        STORED_TABLES, True
    )
    restored = read_tables(
        spark, str(shutil.copytree(tmp_path / "backup", tmp_path / "restored"))
    )
    for name in STORED_TABLES:
        assert all("/restored/" in file for file in restored.table(name).inputFiles())
        assert_same_rows(restored.table(name), read_tables(spark, awkward).table(name))
    with pytest.raises(FileExistsError):
        backup.warehouse_backup(spark, awkward, str(tmp_path / "backup"))


def test_backup_verification_detects_changed_value(spark, awkward):
    modified = branch(spark, awkward)
    with modified.transaction() as tx:
        tx.replace(
            FACTS,
            tx.table(FACTS).withColumn(
                "tax", F.expr("if(order_id = '7', tax + 0.01, tax)")
            ),
        )
    report = backup.compare_copies(read_tables(spark, awkward), modified.snapshot())
    assert [row["table_name"] for row in records(report.filter("NOT verified"))] == [
        FACTS
    ]


def test_backup_verification_detects_value_in_wrong_column(spark, tmp_path):
    customer = {"customer_key": 1, "customer_id": "C-1", "customer_name": "Ada Vel"}
    source_tables, backup_tables = (
        read_tables(
            spark,
            write_tables(
                tmp_path / column, dim_customer=[{**customer, column: "5550100"}]
            ),
        )
        for column in ("phone_number", "email")
    )
    assert by_key(
        backup.compare_copies(source_tables, backup_tables), "table_name", "verified"
    ) == {"dim_customer": False}


def test_key_constraints_detect_duplicate_keys_and_nulls(spark, tmp_path):
    payments = [
        (1, "Credit", "Anycard"),
        (1, "Credit", "Othercard"),
        (2, "Credit", "Anycard"),
        (None, "Cash", None),
    ]
    location = write_tables(
        tmp_path,
        dim_payment=[
            dict(zip(("payment_key", "payment_type", "method_provider"), row))
            for row in payments
        ],
        dim_customer=[{"customer_key": 1, "customer_id": "C-1"}],
    )
    violations = records(
        key_constraint_report(spark, location).filter("failed_count > 0")
    )
    assert sorted(tuple(row.values()) for row in violations) == [
        ("dim_customer", "not_null", "customer_name", 1, 1),
        ("dim_payment", "not_null", "method_provider", 4, 1),
        ("dim_payment", "not_null", "payment_key", 4, 1),
        ("dim_payment", "unique", "payment_key", 4, 1),
        ("dim_payment", "unique", "payment_type", 4, 1),
    ]
