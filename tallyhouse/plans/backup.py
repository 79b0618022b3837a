"""Back up a warehouse and find its unreferenced data folders."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import replace
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.execution import map_concurrently
from tallyhouse.operators.merge import union_by_name
from tallyhouse.sources.warehouse import (
    ROUTED,
    Snapshot,
    Warehouse,
    output_warehouse,
    read_tables,
)


def copy_warehouse(
    origin: Snapshot, target: Warehouse, changed: Mapping[str, DataFrame] | None = None
) -> None:
    """Deep-copy a snapshot of every table to a new warehouse that shares no files with the origin.

    Loads may run concurrently. To restore a backup, open it or copy it to the required location. Streams
    started there reread their source and skip records that are already loaded. ``changed`` overrides
    the contents of the tables it names.
    """
    table_dfs = {
        name: origin.table(name) for name in origin.tables if origin.has_files(name)
    } | dict(changed or {})
    with target.transaction() as tx:
        if any(map(tx.has_files, tx.tables)):
            raise FileExistsError(f"{target.folder.uri} already holds a warehouse")
        tx.tables.update(
            {name: replace(table, segments=[]) for name, table in origin.tables.items()}
        )
        map_concurrently(
            tx.spark, lambda name: tx.replace(name, table_dfs[name]), table_dfs
        )
        tx.notes.update(origin.notes)


def compare_copies(origin: Snapshot, backup: Snapshot) -> DataFrame:
    """Return both row counts, and whether counts and checksums match, for each table with rows on either side."""
    # xxhash64 skips nulls, so each column's null indicator is hashed as well.
    row_hashes = union_by_name(
        snapshot.table(name).select(
            F.lit(name).alias("table_name"),
            F.lit(side).alias("side"),
            F.xxhash64(*table.columns, *map(F.isnull, table.columns))
            .cast("decimal(20,0)")
            .alias("row_hash"),
        )
        for side, snapshot in ((1, origin), (-1, backup))
        for name, table in origin.tables.items()
    )
    return row_hashes.groupBy("table_name").agg(
        F.expr("count_if(side = 1) AS source_rows"),
        F.expr("count_if(side = -1) AS copied_rows"),
        F.expr("sum(side) = 0 AND sum(side * row_hash) = 0 AS verified"),
    )


def unused_folders(tables: Snapshot) -> list[str]:
    """List the superseded or uncommitted data folders that this snapshot does not reference.

    Nothing is deleted. A running job, an older snapshot or a branch may still use these folders,
    so cleanup is left to the deployment's retention policy.
    """
    referenced_paths = {
        segment.path for table in tables.tables.values() for segment in table.segments
    }
    ancestor_paths = {
        str(parent)
        for path in referenced_paths
        for parent in PurePosixPath(path).parents
    }

    def find_unreferenced(parent: str) -> Iterator[str]:
        for name in tables.folder.names(parent):
            if (folder := f"{parent}/{name}") in ancestor_paths:
                yield from find_unreferenced(folder)
            elif folder not in referenced_paths and not name.startswith("_"):
                yield tables.folder.path(folder)

    return [
        folder
        for parent in (*tables.tables, ROUTED)
        for folder in find_unreferenced(parent)
    ]


def warehouse_backup(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Back up the warehouse to ``output`` and verify each copied table."""
    origin = read_tables(spark, location)
    target = output_warehouse(spark, output)
    copy_warehouse(origin, target)
    return compare_copies(origin, target.snapshot())
