"""Tests that streams produce the same tables regardless of arrival order, crashes and restarts."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import cycle

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.catalog import discover_queries
from tallyhouse.definitions import load_definition
from tallyhouse.model import CUSTOMER, FACTS
from tallyhouse.plans import direct_load, star
from tallyhouse.plans.backup import copy_warehouse
from tallyhouse.quality.faults import with_missing_dimensions
from tallyhouse.sources import warehouse as storage
from tallyhouse.sources.documents import stream_documents, write_documents
from tallyhouse.sources.warehouse import Warehouse, read_tables
from tallyhouse.streaming import alerts, increments, ingest, live_sales, sessions
from tests.support import (
    arrow_table,
    assert_same_rows,
    by_key,
    make_source_row,
    order,
    records,
    run_sql,
    source,
)
from tests.test_bronze import hash_payload

STREAM_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name.startswith("stream_")
}


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes rows to a new source file and runs a stream until all input is processed."""
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def write_and_process(start_stream, rows: list[dict]) -> None:
        pq.write_table(
            arrow_table("order_docs", rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        start_stream(stream_documents(spark, input_dir), warehouse).awaitTermination()

    return write_and_process


def get_expected_rows(location: str, name: str) -> list[dict]:
    if name != "stream_bronze_ingest":
        return run_sql(location, load_definition(name))
    columns = "doc_seq, coalesce(mongo_id, '') AS mongo_id, written_at, payload"
    rows = run_sql(location, f"SELECT DISTINCT {columns} FROM order_docs")
    return [{"payload_hash": hash_payload(row.pop("payload")), **row} for row in rows]


def test_streams_write_exactly_once_despite_crashes_before_and_after_commit(
    spark, awkward, tmp_path, monkeypatch
):
    original_publish = Warehouse._publish
    crash_points = {name: ["before", "after"] for name in STREAM_QUERIES}

    def publish_or_crash(warehouse: Warehouse, *args) -> None:
        pending_crashes = crash_points[warehouse.folder.uri.rpartition("/")[2]]
        crash_point = pending_crashes.pop(0) if pending_crashes else None
        if crash_point != "before":
            original_publish(warehouse, *args)
        if crash_point:
            raise OSError(f"lost {crash_point} the commit")

    def check_recovery(name: str) -> None:
        run_query = partial(STREAM_QUERIES[name], spark, awkward, str(tmp_path / name))
        for crash_point in tuple(crash_points[name]):
            with pytest.raises(StreamingQueryException, match=f"lost {crash_point}"):
                run_query()
        assert_same_rows(run_query(), get_expected_rows(awkward, name))

    monkeypatch.setattr(Warehouse, "_publish", publish_or_crash)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_recovery, STREAM_QUERIES))


def test_replay_uses_multiple_micro_batches_and_is_idempotent(spark, sample, tmp_path):
    for _ in range(2):
        landed = ingest.stream_bronze_ingest(spark, sample, str(tmp_path))
        assert_same_rows(landed, get_expected_rows(sample, "stream_bronze_ingest"))
    batches = (
        read_tables(spark, str(tmp_path))
        .table(ingest.LANDED)
        .select("batch_id")
        .distinct()
    )
    assert batches.count() == increments.REPLAY_INCREMENTS


def test_replay_does_not_modify_session_config(spark, awkward, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "set", lambda *args: pytest.fail(f"set {args}")
    )
    assert ingest.stream_bronze_ingest(spark, awkward).count() == 500


def test_streams_ingest_new_files_after_restart_and_restore(
    spark, awkward, tmp_path, monkeypatch
):
    """Start with one to three source files, add another, then restore the warehouse from a backup."""
    monkeypatch.setattr(increments, "REPLAY_INCREMENTS", 1)
    monkeypatch.setattr(storage, "MAX_UNMERGED_UPSERTS", 1)
    monkeypatch.setattr(storage, "KEY_BUCKETS", 3)
    documents = pq.read_table(f"{awkward}/order_docs.parquet")

    def check_restart_and_restore(name: str, num_initial_files: int) -> None:
        location, output, restored = (
            tmp_path / name / subdir for subdir in ("source", "output", "restored")
        )
        (input_dir := location / "order_docs.parquet").mkdir(parents=True)
        shutil.copy(f"{awkward}/dim_product.parquet", location)
        for file_index in range(num_initial_files):
            pq.write_table(
                documents.slice(100 * file_index, 100),
                input_dir / f"{file_index}.parquet",
            )
        STREAM_QUERIES[name](spark, str(location), str(output))
        pq.write_table(
            documents.slice(100 * num_initial_files), input_dir / "later.parquet"
        )
        expected = get_expected_rows(awkward, name)
        assert_same_rows(
            STREAM_QUERIES[name](spark, str(location), str(output)), expected
        )
        copy_warehouse(read_tables(spark, str(output)), Warehouse(spark, str(restored)))
        assert_same_rows(
            STREAM_QUERIES[name](spark, str(location), str(restored)), expected
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_restart_and_restore, STREAM_QUERIES, cycle([1, 2, 3])))


def test_skewed_resubmission_pairs_are_distributed_across_tasks(
    warehouse, deliver, as_if_large
):
    deliver(
        alerts.start_resubmission_alerts,
        [
            make_source_row(doc_seq, order(), hours=doc_seq / 100)
            for doc_seq in range(2000)
        ],
    )
    pairs = warehouse.table(alerts.RESUBMISSIONS)
    pairs_per_task = [
        count for _, count in pairs.groupBy("_metadata.file_path").count().collect()
    ]
    assert (
        sum(pairs_per_task)
        == pairs.select("first_seq", "second_seq").distinct().count()
        == 2000 * 1999 // 2
    )
    assert max(pairs_per_task) < sum(pairs_per_task) / 3


def test_streams_can_share_a_warehouse(spark, awkward, warehouse, tmp_path):
    write_documents(
        read_tables(spark, awkward).table("order_docs").repartition(2),
        tmp_path / "arrivals",
    )
    documents = stream_documents(spark, tmp_path / "arrivals", files_per_increment=1)
    queries = [
        start_stream(documents, warehouse)
        for start_stream in (ingest.start_landing, ingest.start_routing)
    ]
    for query in queries:
        query.awaitTermination()
    tables = warehouse.snapshot()
    landed, clean, rejected = (
        tables.table(name).count()
        for name in (ingest.LANDED, ingest.CLEAN, ingest.QUARANTINE)
    )
    assert landed == clean + rejected == 500
    assert {note.split()[-1] for note in tables.notes} == {
        query.id for query in queries
    }


def test_stale_streamed_record_cannot_overwrite_batch_loaded_fact(
    spark, warehouse, deliver
):
    direct_load.load_directly(
        warehouse, source(spark, [make_source_row(9, order(quantity=9))])
    )
    with pytest.raises(StreamingQueryException, match="Batches load the star"):
        deliver(live_sales.start_star, [make_source_row(1, order(quantity=1))])
    assert by_key(warehouse.table(FACTS), "order_id", "quantity") == {"ORD-1": 9}


def test_late_arriving_order_merges_two_sessions(warehouse, deliver):
    def make_sales(*times: str) -> list[dict]:
        return [
            make_source_row(
                int(time.replace(":", "")), order(sold_at=f"2026-03-01 {time}")
            )
            for time in times
        ]

    def get_sessions() -> list[tuple]:
        rows = records(
            warehouse.table(sessions.SESSIONS)
            .filter("event_count > 0")
            .orderBy("session_start")
        )
        return [
            (
                f"{row['session_start']:%H:%M}",
                f"{row['session_end']:%H:%M}",
                row["event_count"],
            )
            for row in rows
        ]

    deliver(sessions.start_sessions, make_sales("10:00", "11:00", "11:31"))
    assert len(get_sessions()) == 3
    deliver(sessions.start_sessions, make_sales("10:30", "09:45", "11:00"))
    assert get_sessions() == [("09:45", "11:00", 4), ("11:31", "11:31", 1)]
