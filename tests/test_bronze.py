"""Tests for canonical JSON, bronze ingestion, change data capture and compaction. Malformed payloads are synthetic."""

import hashlib
import json
from itertools import groupby

import pyarrow as pa
import pytest
from tallyhouse.plans import versions
from tallyhouse.sources.warehouse import Warehouse
from tests.support import assert_same_rows, order, run_sql, source


def normalize_json(payload: str | None) -> str:
    try:
        return json.dumps(json.loads(payload), sort_keys=True)
    except (TypeError, ValueError):
        return payload or ""


def hash_payload(payload: str | None) -> str:
    return hashlib.sha256(normalize_json(payload).encode()).hexdigest()


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_change_capture_compares_content_and_stores_increment(
    spark, request, tmp_path, tables
):
    location = request.getfixturevalue(tables)
    latest_batch_sql = "SELECT arg_max(batch_id, started_at) FROM batch_runs WHERE bronze_completed_at IS NOT NULL"
    bronze_rows = run_sql(
        location,
        f"FROM bronze_orders WHERE batch_id = ({latest_batch_sql}) ORDER BY bronze_id",
    )
    bronze_by_id = {row["mongo_id"]: row for row in bronze_rows}
    source_by_id = {
        row["mongo_id"]: row
        for row in run_sql(location, "FROM order_docs ORDER BY doc_seq")
    }

    def classify_change(mongo_id: str) -> dict:
        before = bronze_by_id.get(mongo_id, {})
        after = source_by_id.get(mongo_id, {})
        is_unchanged = normalize_json(before.get("payload")) == normalize_json(
            after.get("payload")
        )
        change_kind = (
            "new"
            if not before
            else "deleted" if not after else "unchanged" if is_unchanged else "changed"
        )
        row_ids = {
            "doc_seq": after.get("doc_seq"),
            "bronze_id": before.get("bronze_id"),
        }
        return {"mongo_id": mongo_id, "change_kind": change_kind, **row_ids}

    changes = [
        classify_change(mongo_id)
        for mongo_id in {*bronze_by_id, *source_by_id}
        if mongo_id
    ]
    assert_same_rows(
        versions.source_change_capture(spark, location, str(tmp_path)), changes
    )
    increment_df = (
        Warehouse(spark, str(tmp_path)).table(versions.INCREMENT).drop("change_kind")
    )
    assert_same_rows(
        increment_df,
        [
            source_by_id[row["mongo_id"]]
            for row in changes
            if row["change_kind"] in ("new", "changed")
        ],
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_compaction_deduplicates_consecutive_identical_payloads(
    spark, request, tmp_path, as_if_large, tables
):
    location = request.getfixturevalue(tables)
    expected = []
    bronze_rows = run_sql(
        location, "FROM bronze_orders WHERE mongo_id <> '' ORDER BY mongo_id, bronze_id"
    )
    for mongo_id, doc_rows in groupby(bronze_rows, lambda row: row["mongo_id"]):
        runs = [list(run) for _, run in groupby(doc_rows, lambda row: row["payload"])]
        for version, run in enumerate(runs, 1):
            times = [row["extracted_at"] for row in run]
            values = (
                mongo_id,
                version,
                run[0]["bronze_id"],
                run[-1]["bronze_id"],
                len(run),
                min(times),
                max(times),
            )
            expected.append(
                dict(
                    zip(
                        versions.HISTORY_COLUMNS,
                        (*values, version == len(runs), run[0]["payload"]),
                    )
                )
            )
    result_df = versions.bronze_history_compaction(spark, location, str(tmp_path))
    history_df = Warehouse(spark, str(tmp_path)).table(versions.HISTORY)
    assert_same_rows(history_df, expected)
    assert_same_rows(result_df, history_df.drop("payload"))
