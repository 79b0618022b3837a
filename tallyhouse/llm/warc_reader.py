"""Read WARC archives in parallel byte-range splits, although the format has no reliable sync markers.

A payload may contain a record's magic bytes, or even a nested archive. Each task therefore first lists
the candidate records in its split, each with the offset of its successor. Pointer jumping from
offset 0 then identifies the actual record chain in each file, and only those records are read.
"""

import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.warc_writer import PAGE_ID_FIELD, resolve_filesystem
from tallyhouse.operators.execution import shuffle_partitions
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.skew import salted_join

SPLIT_BYTES = 16 * 2**20
MAX_HEADER_BYTES = 2**20
_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_RE = re.compile(
    rb"(?i)\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r\n"
)
_HEADER_RE = re.compile(rb"WARC/1\.[01]\r\n(?:(?:[\w-]++:|[ \t])[^\r\n]*+\r\n)++\r\n")
_PARTIAL_HEADER_RE = re.compile(
    rb"WARC/1\.[01]\r\n(?:(?:[\w-]++:|[ \t])[^\r\n]*+\r\n)*+[^\r\n]*+\r?"
)
_HEADER_FIELD_RE = re.compile(r"\r\n([\w-]+):[ \t]*([^\r\n]*)")
_READ_BYTES = 4096
_BATCH_BYTES = 4 * 2**20
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class _Split(NamedTuple):
    """A byte range of an open archive, buffered in memory."""

    file: pa.NativeFile
    size: int
    start: int
    data: bytes

    def read(self, offset: int, length: int) -> bytes:
        length = min(length, self.size - offset)
        pos = offset - self.start
        if length <= 0:
            return b""
        return (
            self.data[pos : pos + length]
            if pos + length <= len(self.data)
            else self.file.read_at(length, offset)
        )


def read_archives(
    spark: SparkSession,
    location: str,
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``location`` into one row per record.

    The columns are ``path``, ``offset``, ``headers`` (lowercase names), ``payload`` (without its HTTP
    header), ``record_type``, ``record_id``, ``refers_to``, ``url`` and ``page_id``; missing fields are null.
    The result is empty if there are no files or only empty ones. Compressed archives must have one gzip
    member per record. A corrupt or truncated record raises an error if ``strict`` is set; otherwise,
    the file is read up to that record.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(location)
    )
    split_offsets = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    )
    splits = materialize(
        files.filter("length > 0").select(
            "path", "length", split_offsets.alias("offset")
        )
    )
    num_partitions = max(1, min(splits.count(), shuffle_partitions(spark)))

    def map_splits(offsets: DataFrame, func, schema) -> DataFrame:
        return offsets.repartitionByRange(num_partitions, "path", "offset").mapInArrow(
            partial(func, split_bytes), schema
        )

    candidates = materialize(
        map_splits(
            splits,
            _scan_candidate_offsets,
            "path string, offset bigint, successor bigint, exit bigint",
        )
    )
    entry_offsets = _find_split_entry_offsets(
        splits.filter("offset = 0").select("path", "offset"), candidates
    )
    schema = "path string, offset bigint, headers map<string, string>, payload binary"
    return map_splits(
        entry_offsets, partial(_read_records, strict=strict), schema
    ).withColumns(
        {
            "record_type": _header_field("WARC-Type"),
            "record_id": _header_field("WARC-Record-ID"),
            "refers_to": _header_field("WARC-Refers-To"),
            "url": _header_field("WARC-Target-URI"),
            "page_id": _header_field(PAGE_ID_FIELD).try_cast("bigint"),
        }
    )


def resolve_revisits(records: DataFrame, **inherited: Column) -> DataFrame:
    """Add the named expressions as columns, with each revisit inheriting the values of its referenced response.

    For example, ``resolve_revisits(records, html=F.col("payload"))`` restores the pages. Revisits of unknown
    records get nulls. The original ``headers`` and ``payload`` columns are dropped before the join.
    """
    values = F.struct(*(value.alias(name) for name, value in inherited.items()))
    projected = materialize(
        records.withColumn("_values", values).drop("headers", "payload", *inherited)
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = projected.filter(~is_revisit).select(
        F.col("record_id").alias("refers_to"), "_values"
    )
    referenced = responses.join(
        projected.filter(is_revisit).select("refers_to").distinct(),
        "refers_to",
        "left_semi",
    )
    originals = materialize(referenced.dropDuplicates(["refers_to"]))
    resolved = salted_join(
        projected.filter(is_revisit).drop("_values"),
        originals,
        "refers_to",
        "offset",
        how="left",
    )
    return (
        projected.filter(~is_revisit)
        .unionByName(resolved)
        .select("*", "_values.*")
        .drop("_values")
    )


def _header_field(name: str) -> Column:
    return F.try_element_at("headers", F.lit(name.lower()))


def _find_split_entry_offsets(
    file_starts: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Find the first record offset in each split that is reachable from the start of its file.

    A candidate's ``exit`` is the first offset in its chain beyond its split. Each iteration follows the jumps
    from all offsets reached so far, then doubles the jump length, so n splits take log2(n) iterations.
    """
    join_keys = ["path", "offset"]
    possible_entries = file_starts.union(candidates.select("path", "exit")).distinct()
    jumps = materialize(
        candidates.join(possible_entries, join_keys, "left_semi")
        .drop("successor")
        .dropna()
    )
    reached = file_starts
    while not jumps.isEmpty():
        reached = materialize(
            reached.union(reached.join(jumps, join_keys).select("path", "exit"))
        )
        next_jumps = jumps.toDF("path", "exit", "next_exit")
        jumps = materialize(
            jumps.join(next_jumps, ["path", "exit"]).select(
                *join_keys, F.col("next_exit").alias("exit")
            )
        )
    return reached


def _open_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[tuple[str, _Split]]:
    """Yield each row's URI and the buffered byte range from its ``offset`` to the end of its split."""
    for batch in batches:
        for uri, offset in zip(batch["path"].to_pylist(), batch["offset"].to_pylist()):
            filesystem, path = resolve_filesystem(uri)
            with filesystem.open_input_file(path) as file:
                length = min(split_bytes - offset % split_bytes, file.size() - offset)
                yield uri, _Split(
                    file, file.size(), offset, file.read_at(length, offset)
                )


def _scan_candidate_offsets(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the offsets of all well-formed records. ``exit`` is null if the chain reaches EOF or breaks in the split."""
    for uri, split in _open_splits(batches, split_bytes):
        magic, read_candidate = (
            (_GZIP_MAGIC, _read_gzip_record)
            if uri.endswith(".gz")
            else (_PLAIN_MAGIC, _read_plain_header)
        )
        end, exits = split.start + len(split.data), {}
        search_buffer = split.data + split.read(end, len(magic) - 1)
        offsets = (
            split.start + match.start()
            for match in re.finditer(re.escape(magic), search_buffer)
        )
        successors = {
            offset: record[1]
            for offset in offsets
            if (record := read_candidate(split, offset))
        }
        for offset, successor in reversed(successors.items()):
            exits[offset] = (
                successor if end <= successor < split.size else exits.get(successor)
            )
        columns = (
            list(successors),
            list(successors.values()),
            [exits[offset] for offset in successors],
        )
        arrays = [
            pa.repeat(uri, len(successors)),
            *(pa.array(column, pa.int64()) for column in columns),
        ]
        yield pa.record_batch(arrays, ["path", "offset", "successor", "exit"])


def _read_records(
    split_bytes: int, batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    """Read records sequentially from each verified entry offset to the end of its split."""
    for uri, split in _open_splits(batches, split_bytes):
        offset, rows, buffered_bytes = split.start, [], 0
        while offset < split.start + len(split.data):
            result = (
                _read_gzip_record(split, offset)
                if uri.endswith(".gz")
                else _read_plain_record(split, offset)
            )
            if not result:
                if strict:
                    raise ValueError(f"{uri} has no whole WARC record at byte {offset}")
                break
            rows.append({"path": uri, "offset": offset, **_parse_record(result[0])})
            offset = result[1]
            buffered_bytes = buffered_bytes + len(result[0])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _record_length(prefix: bytes) -> int | None:
    header_match = _HEADER_RE.match(prefix)
    length_match = header_match and _CONTENT_LENGTH_RE.search(
        prefix, 0, header_match.end()
    )
    return length_match and header_match.end() + int(length_match[1]) + len(_BLANK_LINE)


def _read_plain_header(split: _Split, offset: int) -> tuple[bytes, int] | None:
    """Return the record's leading bytes and the next record's offset, without reading the full content block."""
    prefix = split.read(offset, _READ_BYTES)
    if _PARTIAL_HEADER_RE.fullmatch(prefix):
        prefix = split.read(offset, MAX_HEADER_BYTES)
    length = _record_length(prefix)
    is_terminated = (
        length
        and split.read(offset + length - len(_BLANK_LINE), len(_BLANK_LINE))
        == _BLANK_LINE
    )
    return (prefix, offset + length) if is_terminated else None


def _read_plain_record(split: _Split, offset: int) -> tuple[bytes, int] | None:
    result = _read_plain_header(split, offset)
    return result and (split.read(offset, result[1] - offset), result[1])


def _read_gzip_record(split: _Split, offset: int) -> tuple[bytes, int] | None:
    """Decompress the gzip member at ``offset`` and return its record and the next offset, or None if invalid."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    record = bytearray()
    for pos in count(offset, _READ_BYTES):
        chunk = split.read(pos, _READ_BYTES)
        try:
            record += decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk or not _PLAIN_MAGIC.startswith(record[: len(_PLAIN_MAGIC)]):
            return None
        if decompressor.eof:
            is_complete = _record_length(record) == len(record)
            return (
                (bytes(record), pos + len(chunk) - len(decompressor.unused_data))
                if is_complete
                else None
            )


def _parse_record(record: bytes) -> dict:
    raw_header, _, block = record[: -len(_BLANK_LINE)].partition(_BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace"))
    headers = {
        name.lower(): value for name, value in _HEADER_FIELD_RE.findall(unfolded)
    }
    is_http = headers.get("content-type", "").startswith("application/http")
    return {
        "headers": list(headers.items()),
        "payload": block.partition(_BLANK_LINE)[2] if is_http else block,
    }
