import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyhouse.operators.scratch import scratch_location
from tallyhouse.plans.backup import unused_folders
from tallyhouse.quality.constraints import constraint_report
from tallyhouse.sources import warehouse as storage
from tallyhouse.sources.documents import (
    FILE_FORMATS,
    read_document_lines,
    read_documents,
    write_documents,
)
from tallyhouse.sources.warehouse import ConcurrentWriteError, read_tables
from tests.support import assert_same_rows, by_key

COLUMNS = {"id": "bigint", "batch_id": "string"}


def rows(spark, batch_id: str, start: int, end: int):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id", f"'{batch_id}' AS batch_id"
    )


@pytest.fixture
def filled(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.define("things", COLUMNS)
        tx.append("things", rows(spark, "a", 0, 3), ["a"])
    return warehouse


def test_writes_are_visible_only_after_commit_and_preserve_old_snapshots(spark, filled):
    old_snapshot = filled.snapshot()
    with filled.transaction() as tx:
        tx.replace("things", tx.table("things").filter("id > 0"))
        assert (tx.table("things").count(), filled.table("things").count()) == (2, 3)
    assert (filled.table("things").count(), old_snapshot.table("things").count()) == (
        2,
        3,
    )
    assert unused_folders(filled.snapshot()) == [
        old_snapshot.locate(old_snapshot.tables["things"].segments[0])
    ]


def test_transaction_rolls_back_on_exception(spark, filled):
    with pytest.raises(ZeroDivisionError), filled.transaction() as tx:
        tx.append("things", rows(spark, "b", 3, 5))
        raise ZeroDivisionError
    assert filled.table("things").count() == 3


def test_write_conflict_rejects_later_commit(spark, filled):
    with pytest.raises(ConcurrentWriteError), filled.transaction() as slow_tx:
        slow_tx.append("things", rows(spark, "slow", 3, 4))
        with filled.transaction() as fast_tx:
            fast_tx.append("things", rows(spark, "fast", 3, 4))
    assert by_key(filled.table("things"), "id", "batch_id")[3] == "fast"


def test_concurrent_writes_to_different_tables_succeed(spark, filled):
    with filled.transaction() as slow_tx:
        slow_tx.append("things", rows(spark, "slow", 3, 4))
        with storage.Warehouse(spark, filled.folder.uri).transaction() as fast_tx:
            fast_tx.define("others", COLUMNS)
            fast_tx.upsert("others", rows(spark, "fast", 0, 1), ["id"])
    assert (filled.table("things").count(), filled.table("others").count()) == (4, 1)


def test_batch_read_prunes_other_batches(spark, filled):
    with filled.transaction() as tx:
        written = tx.append("things", rows(spark, "b", 3, 5), ["b"])
    assert filled.table("things", ["b"]).inputFiles() == written.inputFiles()
    assert filled.table("things", ["c"]).dtypes == list(COLUMNS.items())


def test_upserts_are_merged_on_read_and_periodically_compacted(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_UNMERGED_UPSERTS", 2)
    expected = {}
    for start in range(4):
        with warehouse.transaction() as tx:
            tx.define("things", COLUMNS)
            tx.upsert("things", rows(spark, f"v{start}", start, start + 3), ["id"])
        expected |= dict.fromkeys(range(start, start + 3), f"v{start}")
        assert by_key(warehouse.table("things"), "id", "batch_id") == expected
        assert (
            sum(
                not segment.parts
                for segment in warehouse.snapshot().tables["things"].segments
            )
            <= 2
        )


def test_lookups_and_merges_access_only_matching_key_buckets(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_UNMERGED_UPSERTS", 1)
    monkeypatch.setattr(storage, "KEY_BUCKETS", 8)

    def upsert_twice(start: int, end: int) -> set[str]:
        with warehouse.transaction() as tx:
            tx.define("things", COLUMNS)
            for version in ("first", "second"):
                tx.upsert(
                    "things", rows(spark, f"{version} of {end}", start, end), ["id"]
                )
        return set(warehouse.table("things").inputFiles())

    files_before = upsert_twice(0, 100)
    files_after = upsert_twice(7, 8)
    assert (
        len(files_before) == len(files_after) == 8
        and len(files_after - files_before) == 1
    )
    result = warehouse.snapshot().lookup("things", spark.range(7, 8))
    assert set(result.inputFiles()) == files_after - files_before and by_key(
        result, "id", "batch_id"
    ) == {7: "second of 8"}


def test_ids_are_not_reused_after_rows_are_deleted(filled):
    with filled.transaction() as tx:
        assert tx.reserve_ids("things", "id", 5) == 2
        tx.replace("things", tx.table("things").filter("false"))
    with filled.transaction() as tx:
        assert tx.reserve_ids("things", "id", 1) == 7


def test_missing_location_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_tables(spark, str(tmp_path / "nowhere"))


def test_missing_table_raises_file_not_found(spark, awkward, tmp_path):
    with pytest.raises(FileNotFoundError, match="No warehouse"):
        constraint_report(spark, str(tmp_path))
    shutil.copy(f"{awkward}/fact_sales.parquet", tmp_path)
    assert not read_tables(spark, str(tmp_path)).table("fact_sales").isEmpty()
    with pytest.raises(FileNotFoundError, match="has no table"):
        constraint_report(spark, str(tmp_path))


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_document_export_round_trip(spark, awkward, tmp_path, file_format):
    documents = read_tables(spark, awkward).table("order_docs")
    write_documents(documents, tmp_path / "export", file_format)
    assert_same_rows(read_documents(spark, tmp_path / "export", file_format), documents)


def test_json_export_is_compressed(spark, sample, tmp_path):
    documents = read_tables(spark, sample).table("order_docs")
    write_documents(documents, tmp_path / "export", "json")
    [payload_bytes] = documents.selectExpr("sum(octet_length(payload))").first()
    assert (
        0
        < sum(file.stat().st_size for file in (tmp_path / "export").glob("part-*"))
        < payload_bytes / 3
    )


def test_jsonl_documents_are_numbered_by_file_and_line(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    # The last two lines are intentionally invalid documents.
    lines = [
        '{"_id": {"$oid": "ab12"}}',
        *(f'{{"_id": "d{n}"}}' for n in range(60)),
        '{"_id": "cut',
        "[]",
    ]
    (tmp_path / "1.jsonl").write_text("\n".join(lines[:5]) + "\n\n")
    (tmp_path / "2.jsonl").write_text("\n".join(lines[5:]))
    documents = read_document_lines(spark, tmp_path)
    assert by_key(documents, "doc_seq", "payload") == dict(
        enumerate(['{"_id": "ab12"}', *lines[1:]], 1)
    )
    ids = by_key(documents, "doc_seq", "mongo_id")
    assert [ids[doc_seq] for doc_seq in (1, 2, 62, 63)] == [
        "ab12",
        "d0",
        "line-62",
        "line-63",
    ]


def test_staged_files_are_deleted_when_transaction_ends(spark, warehouse):
    with warehouse.transaction() as tx:
        [file] = tx.stage(spark.range(1, numPartitions=1)).inputFiles()
        assert Path(urlparse(file).path).exists()
    assert not Path(urlparse(file).path).exists()


def make_session_stub(master: str, settings: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_tables_use_configured_checkpoint_dir():
    cluster_session = make_session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_location(cluster_session, "rows").startswith("hdfs:///shared/rows-")


def test_only_local_sessions_get_default_checkpoint_dir():
    local_session = make_session_stub("local[2]", {})
    first, second = (Path(scratch_location(local_session, "rows")) for _ in range(2))
    assert first != second and first.parent == second.parent and first.parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_location(make_session_stub("yarn", {}), "rows")
