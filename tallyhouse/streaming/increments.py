"""Commit micro-batches to a warehouse exactly once, and replay a stored source as a stream."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.model import SOURCE
from tallyhouse.sources.documents import stream_documents
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    output_warehouse,
    read_tables,
)

REPLAY_INCREMENTS = 3
INCREMENT_BYTES_PER_CORE = 64 * 2**20
_STAGED_SOURCE = "replayed_source"
_MAX_FILE_ROWS = 250_000


def commit_increments(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[Transaction, DataFrame], None],
    output_mode: str = "append",
    every: str | None = None,
    recorded: Callable[[Snapshot], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` in one transaction per micro-batch.

    ``every`` is the trigger interval; without it, the query processes the available data and stops. The
    micro-batch id is committed with its rows, so a batch that Spark redelivers after a crash is skipped.

    A stream that has lost its checkpoint, e.g. after a backup restore, reprocesses its whole source. If
    ``write_batch`` is not idempotent, pass ``recorded`` to return the keys of rows already committed.
    """

    def commit_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress_prefix = f"last increment of {name} "
        progress_key = progress_prefix + query_id
        with warehouse.transaction() as tx:
            if micro_batch_id > tx.notes.get(progress_key, -1):
                checkpoint_was_reset = any(
                    key.startswith(progress_prefix) and key != progress_key
                    for key in tx.notes
                )
                if checkpoint_was_reset and recorded:
                    committed_keys_df = recorded(tx)
                    batch_df = batch_df.join(
                        committed_keys_df, committed_keys_df.columns, "left_anti"
                    )
                write_batch(tx, batch_df)
                tx.notes[progress_key] = micro_batch_id
            else:
                # Stateful operators commit their state only when their output is consumed.
                batch_df.write.format("noop").mode("overwrite").save()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", warehouse.folder.path(f"_streams/{name}")
    ).start()


def replay(
    spark: SparkSession,
    location: str,
    output: str | None,
    start: Callable[[DataFrame, Warehouse], StreamingQuery],
) -> Snapshot:
    """Stream the source stored at ``location`` to completion and return a snapshot of the output tables.

    Rerunning with the same ``output`` resumes from the checkpoint and picks up any new source data.
    """
    warehouse = output_warehouse(spark, output)
    staging_folder = Folder(spark, warehouse.folder.path(_STAGED_SOURCE))
    _stage_source_files(read_tables(spark, location), staging_folder)
    sizes_df = (
        spark.read.format("binaryFile")
        .load(staging_folder.path("*"))
        .agg(F.sum("length"), F.max("length"))
    )
    total_bytes, max_file_bytes = sizes_df.first()
    max_batch_bytes = INCREMENT_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    batch_bytes = min(
        total_bytes // REPLAY_INCREMENTS + max_file_bytes - 1, max_batch_bytes
    )
    documents = stream_documents(
        spark, staging_folder.path("*"), bytes_per_increment=batch_bytes
    )
    start(documents, warehouse).awaitTermination()
    return warehouse.snapshot()


def _stage_source_files(tables: Snapshot, staging_folder: Folder) -> None:
    """Split new and modified source files into small ones, since a micro-batch reads whole files.

    Each row records its source file. Incomplete staging writes are ignored, so their rows are
    staged again; all streams tolerate the resulting duplicates.
    """
    spark = tables.spark
    source_df = tables.table(SOURCE)
    file_fingerprint_sql = "sha2(to_json(struct(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)), 256)"
    new_df = source_df.withColumn(
        "origin", F.expr(file_fingerprint_sql if tables.has_files(SOURCE) else "''")
    )
    completed_paths = [
        staging_folder.path(name)
        for name in staging_folder.names()
        if staging_folder.exists(f"{name}/_SUCCESS")
    ]
    if completed_paths:
        new_df = new_df.join(
            spark.read.schema("origin string").parquet(*completed_paths).distinct(),
            "origin",
            "left_anti",
        )
    row_count = new_df.count()
    if row_count or not completed_paths:
        rows_per_file = min(
            row_count // (REPLAY_INCREMENTS * spark.sparkContext.defaultParallelism)
            + 1,
            _MAX_FILE_ROWS,
        )
        new_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            staging_folder.path(uuid.uuid4().hex)
        )
