"""Read and write order document files, with one row per delivery of a document version.

``doc_seq`` is the source's write order, and rows that share it are duplicates. ``mongo_id`` identifies the
document across versions. ``payload`` is its raw JSON text, which is unvalidated and may be malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json_values import parse_object, string_value
from tallyhouse.functions.native_values import unwrap_native_values
from tallyhouse.functions.text import is_blank
from tallyhouse.model import DOCUMENT_COLUMNS, SOURCE, ddl
from tallyhouse.operators.execution import (
    prevent_filter_pushdown,
    repartition_small_scan,
)
from tallyhouse.operators.numbering import number_rows_by_offset
from tallyhouse.operators.scratch import COMPACT_PARQUET, materialize
from tallyhouse.sources.warehouse import read_tables

FILE_FORMATS = ("parquet", "json")
_MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Gzip files are not splittable (each is read by a single task), so cap the records per file.
_GZIP_JSON_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "100000",
}


def read_documents(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet or JSON Lines files with the declared schema.

    Invalid payloads are read as is and quarantined later. A malformed record means the export is
    corrupt, so the read fails instead of silently dropping a document.
    """
    return spark.read.load(
        str(path), file_format, ddl(DOCUMENT_COLUMNS), mode="FAILFAST"
    )


def read_document_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw document store dump, with one document per line, into the source schema.

    Wrapped ids and dates become strings. Lines are numbered by file name and position, so a later line
    is a newer version. A document's id is its ``_id``, or null if that is not a string. Lines that are not
    JSON objects get a synthetic id, so that every malformed line is quarantined.
    The files may be gzipped. They are read once, and their lines are numbered without a shuffle.
    """
    split_columns = {
        "file": "_metadata.file_path",
        "split": "_metadata.file_block_start",
    }
    lines = (
        spark.read.text(str(path))
        .filter(~is_blank("value"))
        .select(
            unwrap_native_values("value").alias("payload"),
            F.col("_metadata.file_modification_time").alias("written_at"),
            *(F.col(source).alias(name) for name, source in split_columns.items()),
            F.monotonically_increasing_id().alias("line"),
        )
    )
    parsed = prevent_filter_pushdown(
        lines.withColumn("top", parse_object("payload", "struct<_id:variant>")), "top"
    )
    annotated = parsed.withColumns(
        {"mongo_id": string_value(F.col("top._id")), "broken": F.isnull("top")}
    ).drop("top")
    numbered = number_rows_by_offset(
        materialize(annotated, **COMPACT_PARQUET),
        list(split_columns),
        "line",
        "doc_seq",
    )
    mongo_id = F.when(F.col("broken"), F.concat(F.lit("line-"), "doc_seq")).otherwise(
        F.col("mongo_id")
    )
    documents = numbered.withColumns(
        {"mongo_id": mongo_id, "shard_key": F.lit(None).cast("string")}
    )
    return documents.select(*DOCUMENT_COLUMNS)


def stream_documents(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    files_per_increment: int | None = None,
    bytes_per_increment: int | None = None,
) -> DataFrame:
    """Stream files from a directory with the declared schema. At most one per-trigger limit may be set."""
    limits = {
        "maxFilesPerTrigger": files_per_increment,
        "maxBytesPerTrigger": bytes_per_increment,
    }
    options = {name: limit for name, limit in limits.items() if limit}
    return spark.readStream.load(
        str(path), file_format, ddl(DOCUMENT_COLUMNS), mode="FAILFAST", **options
    )


def write_documents(
    documents: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Write documents to a new directory so that they round-trip through ``read_documents``. JSON is gzipped."""
    writer = documents.select(*DOCUMENT_COLUMNS).write.options(
        **(_GZIP_JSON_OPTIONS if file_format == "json" else {})
    )
    writer.save(str(path), file_format, timestampFormat=_MICROSECOND_FORMAT)


def write_document_lines(lines: DataFrame, path: str) -> None:
    """Write one column of raw documents to a new directory as gzipped JSON Lines, for ``read_document_lines``."""
    lines.write.options(**_GZIP_JSON_OPTIONS).text(str(path))


def stored_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read the source table stored with the warehouse, repartitioned as needed so that all cores can parse it."""
    return repartition_small_scan(read_tables(spark, location).table(SOURCE))


def document_id() -> Column:
    """Return the document id as stored in the warehouse, with null replaced by an empty string."""
    return F.coalesce("mongo_id", F.lit("")).alias("mongo_id")
