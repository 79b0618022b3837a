"""Write pages as WARC 1.1 archives, deduplicating payloads with revisit records."""

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import anti_join
from tallyhouse.operators.merge import union_by_name
from tallyhouse.operators.scratch import materialize
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.filesystem import Folder

MIN_REVISIT_BYTES = 1000
# The profile URI that the WARC spec defines for revisits with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"
UNKNOWN_URL = "about:blank"
_GZIP_LEVEL = 1


def write_archives(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder, one archive per task.

    The payload is ``html`` encoded as UTF-8, or its raw bytes if binary; null becomes an empty payload.
    Among duplicate payloads of at least ``min_revisit_bytes``, the row with the largest ``page_id`` is
    written as a response and the rest as revisits of it. Rows with the same id and payload produce
    duplicate records. A null id is omitted from the header, a null URL becomes ``about:blank``, and line
    breaks in a URL are percent-encoded. Other columns are ignored. With ``compress``, each record is a
    separate gzip member.

    Only digests and duplicate pages are shuffled.
    """
    folder = Folder(pages.sparkSession, location)
    if folder.names():
        raise FileExistsError(f"{location} is not empty")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    captures = captures.withColumns(
        {
            "record_id": _record_id(),
            "sha1": F.sha1("payload"),
            "payload_bytes": F.octet_length("payload"),
        }
    )
    revisits = _find_revisits(
        captures.filter(F.col("payload_bytes") >= min_revisit_bytes).drop("payload")
    )
    responses = anti_join(captures, revisits, ["record_id"])
    records = union_by_name([responses, revisits]).select(
        _format_record(captured_at or datetime.now(UTC))
    )

    filesystem, path = resolve_filesystem(folder.uri)
    filesystem.create_dir(path)
    archive_paths = records.mapInArrow(
        partial(_write_archive, folder=folder.uri, compress=compress), "path string"
    )
    archive_paths.write.format("noop").mode("append").save()


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI, which is not percent-encoded."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so revisit references stay valid across tasks and retries."""
    digest = F.md5(F.concat_ws(":", "page_id", "content"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    digests = materialize(digests)
    response_id = F.max(F.struct("page_id", "record_id"))["record_id"].alias(
        "refers_to"
    )
    duplicates = (
        digests.groupBy("content")
        .agg(response_id, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = salted_join(
        digests, materialize(duplicates.drop("copies")), "content", "record_id"
    )
    return materialize(joined.filter("record_id <> refers_to"))


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _format_record(captured_at: datetime) -> Column:
    is_revisit = F.col("refers_to").isNotNull()
    body = F.coalesce("payload", F.lit(b""))
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.col("payload_bytes"),
        },
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": F.coalesce(url, F.lit(UNKNOWN_URL)),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("refers_to"),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(
        _format_header("WARC/1.1", fields), http_header, body, F.lit(b"\r\n\r\n")
    ).alias("record")


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    """Write to a hidden temporary file and then rename it, so a retried task replaces its entire archive."""
    records = (record.as_py() for batch in batches for record in batch["record"])
    if (first := next(records, None)) is None:
        return
    filesystem, path = resolve_filesystem(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as archive:
        for record in chain([first], records):
            archive.write(
                gzip.compress(record, _GZIP_LEVEL, mtime=0) if compress else record
            )
    final_path = f"{path}/part-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
    filesystem.move(temp_path, final_path)
    yield pa.record_batch({"path": [final_path]})
