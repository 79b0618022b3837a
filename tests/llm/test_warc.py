import gzip
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallyhouse.definitions import load_definition
from tallyhouse.llm.queries import archived_pages
from tallyhouse.llm.warc_reader import read_archives, resolve_revisits
from tallyhouse.llm.warc_writer import write_archives
from tests.llm.support import (
    keyed,
    random_text,
    run_sql,
    table,
    with_extra_columns,
    write_corpus,
)
from tests.support import assert_same_rows


def record(block: bytes, length: int | None = None) -> bytes:
    """Build a synthetic WARC record with header formatting that a third-party writer might use."""
    header = b"WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n over lines\r\ncontent-length:%d\r\n\r\n"
    return header % (len(block) if length is None else length) + block + b"\r\n\r\n"


DECOYS = (
    record(b"inner") * 30
    + b"WARC/1.1\r\n"
    + record(b"too long", 10**15)
    + record(b"ends with its host")[:-4]
)
PAGES = [
    *((n, f"https://example.org/{n}", "é" * 500) for n in range(10)),
    *((n, None, "x" * 999) for n in range(10, 13)),
    (13, "https://example.org/\r\nContent-Length: 1", None),
    (14, "", ""),
    (15, "https://example.org/archive", DECOYS.decode()),
    (16, "https://example.org/archive", DECOYS.decode()),
    (-17, "https://example.org/long", random_text(0, 3000) + "\x00\r\n\r\n"),
]


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_with_small_splits(spark, as_if_large, tmp_path, compress):
    location = str(tmp_path / "my archives")
    pages_df = with_extra_columns(
        table(spark, "pages", PAGES), "payload", "record_id"
    ).coalesce(2)
    write_archives(pages_df, location, compress=compress)
    actual = keyed(
        resolve_revisits(read_archives(spark, location, 1500), html=F.col("payload")),
        "page_id",
    )
    assert {n: row["html"] for n, row in actual.items()} == {
        n: (html or "").encode() for n, _, html in PAGES
    }
    assert sorted(
        n for n, row in actual.items() if row["record_type"] == "revisit"
    ) == [*range(9), 15]
    assert [actual[n]["url"] for n in (12, 13)] == [
        "about:blank",
        "https://example.org/%0D%0AContent-Length: 1",
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, location)


def test_ignores_magic_bytes_inside_payloads(spark, tmp_path):
    noise = random.Random(0).randbytes(2000)
    blocks = [
        DECOYS,
        b"",
        gzip.compress(record(b"nested member")) * 30,
        noise + b"\x1f\x8b\x08" + noise,
        b"last",
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "stored.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block), 0) for block in blocks)
    )
    (tmp_path / "empty.warc").touch()
    # The second record's magic bytes span the first split boundary of the uncompressed file.
    rows = (
        read_archives(spark, str(tmp_path), len(record(DECOYS)) + 2)
        .orderBy("path", "offset")
        .collect()
    )
    assert [row.payload for row in rows] == blocks * 2
    metadata = {(row.record_type, row.headers["note"], row.page_id) for row in rows}
    assert metadata == {("resource", "folded over lines", None)}


def test_truncated_record_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(record(b"whole") + record(DECOYS)[:-40])
    assert [
        row.payload
        for row in read_archives(spark, str(tmp_path), 1000, strict=False).collect()
    ] == [b"whole"]
    with pytest.raises(PythonException, match="no whole WARC record"):
        read_archives(spark, str(tmp_path)).collect()


def test_writes_duplicate_rows_and_null_ids(spark, tmp_path):
    rows = [
        (1, "u", "y" * 1000),
        (1, "u", "y" * 1000),
        (None, "u", "y" * 1000),
        (1, "u", "z"),
    ]
    write_archives(table(spark, "pages", rows), str(tmp_path))
    df = resolve_revisits(
        read_archives(spark, str(tmp_path)), html=F.col("payload").cast("string")
    )
    assert sorted(
        map(repr, map(tuple, df.select("page_id", "url", "html").collect()))
    ) == sorted(map(repr, rows))


@pytest.mark.parametrize("pages", [PAGES, []])
def test_archived_pages_matches_sql_definition(spark, tmp_path, pages):
    location = write_corpus(tmp_path, pages=pages)
    assert_same_rows(
        archived_pages(spark, location),
        run_sql(location, load_definition("archived_pages")),
    )
