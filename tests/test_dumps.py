"""Tests for loading document store dumps and reading recorded check results."""

import gzip
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyhouse.functions.native_values import unwrap_native_values
from tallyhouse.model import SOURCE
from tallyhouse.sources.documents import read_document_lines, write_document_lines
from tests.support import by_key, make_source_row, order, source

VALID_EXTENDED_JSON_CASES = [
    ({"$oid": "ab12"}, "ab12"),
    ({"$date": 1_500}, "1970-01-01 00:00:01.500000"),
    ({"$date": {"$numberLong": "-1000"}}, "1969-12-31 23:59:59"),
    ({"$date": "2026-03-01T00:15:00.000+07:00"}, "2026-02-28 17:15:00"),
    ({"$date": "2026-03-01"}, "2026-03-01 00:00:00"),
    (
        [{"deep": {"$date": "0099-03-01 09:15:00.000001Z"}}],
        [{"deep": "0099-03-01 09:15:00.000001"}],
    ),
]
INVALID_EXTENDED_JSON_VALUES = [
    {"$oid": 7},
    {"$oid": "ab12", "more": 1},
    *(
        {"$date": date}
        for date in (
            None,
            True,
            "soon",
            "2026-02-30",
            "20260301",
            10**20,
            {"$numberLong": "1.5"},
        )
    ),
]


def test_converts_extended_json_ids_and_dates_to_strings(spark):
    cases = [
        *VALID_EXTENDED_JSON_CASES,
        *((value, value) for value in INVALID_EXTENDED_JSON_VALUES),
    ]
    texts = [json.dumps({"v": value}) for value, _ in cases] + [
        '{"v": {"\\u0024oid": "escaped"}}',
        '{"$oid": "cut',
    ]
    result_df = spark.createDataFrame([[text] for text in texts], "text string").select(
        unwrap_native_values("text")
    )
    expected = [json.dumps({"v": value}) for _, value in cases] + [
        '{"v": "escaped"}',
        texts[-1],
    ]
    assert [text for (text,) in result_df.collect()] == expected


def test_each_dump_line_is_unwrapped_once(spark, tmp_path, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda text: call_count.add(1) or text).asNondeterministic()
    monkeypatch.setattr(
        "tallyhouse.sources.documents.unwrap_native_values", counting_udf
    )
    for file_index in range(3):
        (tmp_path / f"{file_index}.jsonl").write_text(
            "\n\n".join(order(_id=f"d{20 * file_index + n}") for n in range(1, 21))
        )
    assert by_key(read_document_lines(spark, tmp_path), "doc_seq", "mongo_id") == {
        n: f"d{n}" for n in range(1, 61)
    }
    assert call_count.value == 60


def test_gzipped_dump_round_trip_preserves_line_order(spark, tmp_path):
    lines = [order(_id=f"d{n}") for n in range(40)]
    write_document_lines(
        spark.createDataFrame([[line] for line in lines], "line string"),
        tmp_path / "dump",
    )
    files = sorted((tmp_path / "dump").glob("part-*"))
    assert (
        b"".join(gzip.decompress(file.read_bytes()) for file in files)
        .decode()
        .splitlines()
        == lines
    )
    assert by_key(
        read_document_lines(spark, tmp_path / "dump"), "doc_seq", "payload"
    ) == dict(enumerate(lines, 1))


def test_payloads_are_stored_with_zstd_compression(spark, warehouse, tmp_path):
    with warehouse.transaction() as tx:
        tx.append(SOURCE, source(spark, [make_source_row(1, order())]).coalesce(1))
    [file] = tmp_path.rglob("part-*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
