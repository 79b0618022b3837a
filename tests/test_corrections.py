"""Tests for batch rollback, star schema repair and customer data erasure."""

import json
from contextlib import suppress

import pyarrow.parquet as pq
import pytest

from tallyhouse.model import BRONZE, CUSTOMER, FACTS, SILVER
from tallyhouse.plans import erasure, repair
from tallyhouse.sources.warehouse import Warehouse, branch, read_tables
from tests.support import assert_same_rows, by_key, records, run_sql
from tests.test_bronze import hash_payload


def test_repair_updates_only_mismatched_rows_and_is_idempotent(spark, awkward):
    warehouse = branch(spark, awkward)
    load_times = by_key(warehouse.table(FACTS), "order_id", "loaded_at")
    customers_before = records(warehouse.table(CUSTOMER.table))
    repair.repair_star(warehouse)
    snapshot = warehouse.snapshot()
    outcomes = records(repair.repair_outcomes(snapshot))
    for fact in outcomes:
        assert (fact["loaded_at"] != load_times.get(fact["order_id"])) == (
            fact["action"] in ("restored", "corrected")
        )
    orphan_ids = {fact["order_id"] for fact in outcomes if fact["action"] == "orphaned"}
    assert orphan_ids and orphan_ids == set(
        by_key(snapshot.table(repair.ORPHANS), "order_id", "missing_dimensions")
    )
    customers_after = records(snapshot.table(CUSTOMER.table))
    assert all(customer in customers_after for customer in customers_before)

    repair.repair_star(warehouse)
    assert set(
        by_key(warehouse.table(repair.REPAIR_LOG), "order_id", "action").values()
    ) == {"confirmed"}
    assert_same_rows(warehouse.table(FACTS), snapshot.table(FACTS))


def extract_customer_id(payload: str | None) -> str | None:
    with suppress(ValueError, TypeError, KeyError):
        customer_id = json.loads(payload, parse_constant=int)["customer"]["customer_id"]
        return customer_id if isinstance(customer_id, str) else None


def get_rows_with_erasure_flag(location: str) -> list[dict]:
    columns = "row_id, customer_id, customer_name, phone_number, email, payload_hash"
    customers_sql = "SELECT customer_key, customer_id, customer_name, phone_number, email, NULL FROM dim_customer"
    silver_columns = "silver_id, customer_id, customer_name, customer_phone_number, customer_email, payload_hash, bronze_id"
    customers = run_sql(
        location,
        f"SELECT 'dim_customer' AS table_name, * FROM ({customers_sql}) t({columns})",
    )
    silver = run_sql(
        location,
        f"SELECT '{SILVER}' AS table_name, * FROM (SELECT {silver_columns} FROM {SILVER}) t({columns})",
    )
    source_customer_ids = {
        extract_customer_id(row["payload"])
        for row in run_sql(location, "FROM order_docs")
    }
    erased_ids = {row["customer_id"] for row in customers} - source_customer_ids

    bronze, new_hashes = [], {}
    for row in run_sql(location, f"FROM {BRONZE}"):
        if (customer_id := extract_customer_id(row["payload"])) in erased_ids:
            document = json.loads(row["payload"])
            document["customer"].update(
                customer_name="(erased)", phone_number=None, email=None
            )
            new_hashes[row["bronze_id"]] = hash_payload(json.dumps(document))
        values = (
            row["bronze_id"],
            customer_id,
            None,
            None,
            None,
            new_hashes.get(row["bronze_id"], row["payload_hash"]),
        )
        bronze.append({"table_name": BRONZE, **dict(zip(columns.split(", "), values))})
    for row in silver:
        row["payload_hash"] = new_hashes.get(row.pop("bronze_id"), row["payload_hash"])
    for row in customers + silver:
        if row["customer_id"] in erased_ids:
            row.update(customer_name="(erased)", phone_number=None, email=None)
    return [
        {**row, "erased": row["customer_id"] in erased_ids}
        for row in customers + silver + bronze
    ]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_erasure_matches_reference_and_retains_no_old_versions(
    spark, request, as_if_large, tmp_path, tables
):
    location = request.getfixturevalue(tables)
    output_dir = tmp_path / "erased"
    expected = get_rows_with_erasure_flag(location)
    assert_same_rows(
        erasure.customer_erasure(spark, location, str(output_dir)), expected
    )
    for name in (BRONZE, SILVER, CUSTOMER.table):
        rows_on_disk = sum(
            pq.read_metadata(file).num_rows
            for file in output_dir.glob(f"{name}/**/*.parquet")
        )
        assert rows_on_disk == sum(row["table_name"] == name for row in expected)
    assert all(
        location not in manifest.read_text()
        for manifest in output_dir.glob("_manifests/*.json")
    )

    erased_ids_df = spark.createDataFrame(
        [[row["customer_id"]] for row in expected if row["erased"]],
        "customer_id string",
    )
    erased_once = read_tables(spark, str(output_dir))
    erased_twice = Warehouse(spark, str(tmp_path / "again"))
    erasure.erase_customers(erased_once, erased_twice, erased_ids_df)
    for name in (BRONZE, SILVER, CUSTOMER.table):
        assert_same_rows(erased_twice.table(name), erased_once.table(name))
