import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import sharding
from tallyhouse.llm.queries import balanced_shards
from tallyhouse.llm.sharding import record_size, shard_by_bytes, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    keyed,
    random_text,
    stored,
    table,
    with_extra_columns,
)
from tests.support import get_executed_plan


def assert_balanced(
    rows: list[dict], num_shards: int, tolerance: float = 0.001
) -> None:
    rows_by_shard = [
        [row for row in rows if row["shard"] == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    end_offsets = list(
        accumulate(
            sum(row["size"] for row in shard_rows) for shard_rows in rows_by_shard
        )
    )
    max_deviation = max(
        tolerance * end_offsets[-1] / num_shards, max(row["size"] for row in rows) / 2
    )
    assert all(
        abs(end - end_offsets[-1] * i / num_shards) <= max_deviation
        for i, end in enumerate(end_offsets, 1)
    )


@pytest.mark.parametrize("part_bytes, fan_out", [(2**30, 256), (9_000, 8)])
def test_shards_are_sorted_and_balanced_with_many_duplicates(
    spark, monkeypatch, part_bytes, fan_out
):
    monkeypatch.setattr(sharding, "MAX_FAN_OUT", fan_out)
    docs_df = documents(
        spark,
        [
            random_text(n, n % 20) if n % 3 else random_text("copy", 12)
            for n in range(3000)
        ],
    )
    sharded_df = shard_by_bytes(docs_df, 7, part_bytes=part_bytes)
    assert get_executed_plan(sharded_df).count("Exchange ") == 1
    rows = list(
        keyed(
            sharded_df.withColumns(
                {"size": record_size(), "code": F.xxhash64("text", F.lit(0))}
            )
        ).values()
    )
    assert len(rows) == 3000
    assert_balanced(rows, 7)
    assert sorted(rows, key=lambda r: (r["shard"], r["slot"])) == sorted(
        rows, key=lambda r: (r["code"], r["doc_id"])
    )


def test_splitter_within_duplicates_is_stable_while_others_are_refined(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "MAX_FAN_OUT", 16)
    rows = [(n, random_text(n, 3)) for n in range(60)] + [
        (100 + n, "evenly numbered") for n in range(60)
    ]
    rows += [(doc_id, "oddly numbered") for doc_id in (*range(200, 260), 2**24)]
    assert_balanced(
        shard_by_bytes(table(spark, "documents", rows), 5)
        .withColumn("size", record_size())
        .collect(),
        5,
    )


def test_shards_and_writes_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "a"),
        (-5, "b"),
        (-5, "b"),
        (2**63 - 1, "b"),
    ]
    docs_df = with_extra_columns(
        table(spark, "documents", rows), "shard", "slot", "code"
    )
    sharded_df = shard_by_bytes(docs_df, 40).withColumn("size", record_size())
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = pq.read_table(tmp_path / "shards").to_pylist()
    assert sorted(repr((row["doc_id"], row["text"])) for row in written_rows) == sorted(
        map(repr, rows)
    )
    assert_balanced(written_rows, 40)
    assert shard_by_bytes(docs_df, 1).agg(F.max("shard"), F.max("slot")).first() == (
        0,
        len(rows) - 1,
    )
    assert shard_by_bytes(docs_df.limit(0), 40).count() == 0


def test_sample_shards_are_balanced_and_preserve_content(spark, sample):
    actual = keyed(balanced_shards(spark, sample))
    assert_balanced(list(actual.values()), 40)
    texts = {row["doc_id"]: row["text"].encode() for row in stored(sample, "documents")}
    expected = {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in actual.items()
    } == expected
