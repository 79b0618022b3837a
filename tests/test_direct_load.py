import pytest

from tallyhouse.definitions import load_definition
from tallyhouse.model import DEAD_LETTERS, FACTS, JOB_AUDIT
from tallyhouse.plans import direct_load, recovery
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    by_key,
    make_source_rows,
    to_money,
    order,
    records,
    run_sql,
    source,
)


def test_dead_letters_preserve_full_payload_and_match_audit(spark, awkward, tmp_path):
    dead_letters_df = direct_load.lenient_dead_letters(spark, awkward, str(tmp_path))
    expected = run_sql(awkward, load_definition("unloadable_documents"))
    assert_same_rows(
        dead_letters_df.filter("error_message <> '' AND job_id = 1").select(
            *expected[0]
        ),
        expected,
    )
    [job] = records(Warehouse(spark, str(tmp_path)).table(JOB_AUDIT))
    assert (job["status"], job["records_processed"], job["error_count"]) == (
        "SUCCESS",
        500,
        len(expected),
    )


def test_subsequent_job_upserts_facts_and_appends_dead_letters(spark, warehouse):
    direct_load.load_directly(
        warehouse,
        source(spark, make_source_rows(order(price=1), order(order_id=""), "[]")),
    )
    direct_load.load_directly(
        warehouse,
        source(spark, make_source_rows(order(price=2), order(price=-3), None)),
    )

    assert by_key(warehouse.table(FACTS), "order_id", "price") == {
        "ORD-1": to_money(2),
        "": to_money(10.5),
    }
    assert sorted(
        by_key(warehouse.table(DEAD_LETTERS), "error_id", "job_id").values()
    ) == [1, 2, 2]
    assert by_key(warehouse.table(JOB_AUDIT), "job_id", "error_count") == {1: 1, 2: 2}


def test_failed_job_commits_only_its_audit_row(spark, warehouse):
    failing_warehouse = recovery.FaultInjectingWarehouse(spark, warehouse.folder.uri)
    with pytest.raises(recovery.InjectedFault):
        direct_load.load_directly(
            failing_warehouse, source(spark, make_source_rows(order(), "[]"))
        )
    snapshot = warehouse.snapshot()
    [job] = records(snapshot.table(JOB_AUDIT))
    assert job["status"] == "FAILED" and job["end_time"] >= job["start_time"]
    assert list(filter(snapshot.has_files, snapshot.tables)) == [JOB_AUDIT]
