"""A transactional warehouse built from immutable Parquet directories and versioned manifests.

Plain Parquet has no transactions, but a stage must update several tables atomically. Jobs therefore
only write new directories, then commit one small manifest listing the directories of every table.
A job that fails before committing leaves no visible changes, and readers keep the snapshot they opened.

Layer tables are partitioned by batch, and compacted upsert tables by key bucket,
so a job reads only the partitions it needs.

A directory of ``<table>.parquet`` files without a manifest is read as a warehouse's initial version.
"""

from __future__ import annotations

import copy
import json
import logging
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model import CORE_TABLES, LAYER_TABLES, TABLES, Columns, ddl
from tallyhouse.operators.execution import map_concurrently
from tallyhouse.operators.merge import latest
from tallyhouse.operators.scratch import COMPACT_PARQUET, scratch_location
from tallyhouse.sources.filesystem import Folder, StagingFolder

log = logging.getLogger(__name__)

MANIFESTS = "_manifests"
ROUTED = "routed"
MAX_UNMERGED_UPSERTS = 16
KEY_BUCKETS = 256
# Spark's directory name for a null or empty partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Serializes commits from streams in the same application.
_COMMIT_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. This transaction published nothing, so it is safe to retry."""


@dataclass
class Segment:
    """A data directory of one table, with the batch ids or key buckets it contains, if known."""

    path: str
    parts: Sequence[str] | None = None

    def may_hold(self, partitions: Sequence[str] | None) -> bool:
        return (
            partitions is None
            or self.parts is None
            or not set(self.parts).isdisjoint(partitions)
        )


@dataclass
class Table:
    """A table's manifest entry. If ``keys`` is set, reads return only the highest ``version`` per key."""

    columns: dict[str, str]
    segments: list[Segment] = field(default_factory=list)
    keys: Sequence[str] | None = None
    version: str | None = None


@dataclass
class Snapshot:
    """One version of a warehouse. ``notes`` holds small metadata values committed with the tables."""

    spark: SparkSession
    folder: Folder
    version: int
    tables: dict[str, Table]
    notes: dict[str, Any]

    def table(self, name: str, batch_ids: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally filtering to ``batch_ids`` and pruning the segments of other batches."""
        segments = self._segments(name, None if self._entry(name).keys else batch_ids)
        rows = self._current(name, self._scan(name, segments))
        return rows if batch_ids is None else rows.filter(in_batches(batch_ids))

    def lookup(
        self, name: str, keys_df: DataFrame, within: Column | str = "true"
    ) -> DataFrame:
        """Return the rows whose keys appear in ``keys_df``, scanning and deduplicating only their buckets.

        ``within`` is pushed down to the scan. If a row satisfies it, all its later versions must too.
        """
        is_bucketed = self._entry(name).keys and any(
            segment.parts for segment in self._segments(name)
        )
        rows = self._scan(
            name,
            self._segments(
                name, self._buckets_of(name, keys_df) if is_bucketed else None
            ),
        )
        return self._current(
            name, rows.filter(within).join(keys_df, keys_df.columns, "left_semi")
        )

    def unmerged(self, name: str) -> DataFrame:
        """Return all rows in a table's files, including versions superseded by an upsert."""
        return self._scan(name, self._segments(name))

    def has_files(self, name: str) -> bool:
        return name in self.tables and bool(self.tables[name].segments)

    def highest(self, name: str, column: str) -> int:
        """Return the maximum value of an id column, or 0 if the table is empty."""
        return (
            (self.unmerged(name).agg(F.max(column)).first()[0] or 0)
            if self.has_files(name)
            else 0
        )

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for name in self.tables:
            self.table(name).createOrReplaceTempView(name)

    def locate(self, segment: Segment) -> str:
        """Return a segment's full path. A warehouse uses relative paths for its own segments so it can be moved."""
        return segment.path if ":/" in segment.path else self.folder.path(segment.path)

    def _entry(self, name: str) -> Table:
        if name not in self.tables:
            raise FileNotFoundError(f"{self.folder.uri} has no table {name}")
        return self.tables[name]

    def _segments(
        self, name: str, partitions: Sequence[str] | None = None
    ) -> list[Segment]:
        return [
            segment
            for segment in self._entry(name).segments
            if segment.may_hold(partitions)
        ]

    def _bucket(self, name: str) -> Column:
        return F.pmod(F.xxhash64(self.tables[name].keys[0]), F.lit(KEY_BUCKETS)).cast(
            "string"
        )

    def _buckets_of(self, name: str, rows: DataFrame) -> list[str]:
        return [
            bucket for (bucket,) in rows.select(self._bucket(name)).distinct().collect()
        ]

    def _scan(self, name: str, segments: Sequence[Segment]) -> DataFrame:
        columns = self.tables[name].columns
        if not segments:
            return _conform_to_schema(
                self.spark.range(0).filter("false").select(), columns
            )
        return self.spark.read.schema(ddl(columns)).parquet(*map(self.locate, segments))

    def _current(self, name: str, rows: DataFrame) -> DataFrame:
        table = self.tables[name]
        return (
            latest(rows, table.keys, F.struct(table.version)).select(*table.columns)
            if table.keys
            else rows
        )


@dataclass
class Transaction(Snapshot):
    """The uncommitted next version of a warehouse, with read-your-writes semantics."""

    staging: StagingFolder | None = None

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize rows for reuse. The staged files are deleted when the transaction ends."""
        self.staging = self.staging or StagingFolder(self.spark)
        location = self.staging.path(uuid.uuid4().hex)
        _writer(rows).parquet(location)
        return self.spark.read.schema(rows.schema).parquet(location)

    def define(self, name: str, columns: Columns) -> None:
        """Create a table or add missing columns. Existing files are kept, and new columns read as null for them."""
        table = self.tables.setdefault(name, Table({}))
        for column, data_type in columns.items():
            table.columns.setdefault(column, data_type)

    def recreate(self, name: str, columns: Columns) -> None:
        """Replace a table with an empty one that has exactly these columns."""
        self.tables[name] = Table(dict(columns))

    def append(
        self, name: str, rows: DataFrame, batch_ids: Sequence[str] | None = None
    ) -> DataFrame:
        """Append rows to a table and return them as written."""
        segment = self._write(name, rows, batch_ids)
        self.tables[name].segments.append(segment)
        return self._scan(name, [segment])

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows``, which may be derived from the table itself."""
        self.tables[name].segments = self._write_parts(name, rows)
        return self.table(name)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key_columns: Sequence[str],
        version: str | None = None,
    ) -> DataFrame:
        """Upsert rows that are unique by ``key_columns`` and return them as written.

        Uses merge-on-read: rows are appended, and readers take the highest ``version`` per key, or the
        last write if no version column is given. Appends are periodically compacted into their key buckets.
        """
        if version is None:
            version = "revision"
            self.define(name, {version: "bigint"})
            rows = rows.withColumn(
                version, F.lit(self.reserve_ids(name, version, 1) + 1)
            )
        table = self.tables[name]
        if table.segments:
            table.keys, table.version = list(key_columns), version
        written_df = self.append(name, rows)
        unmerged_segments = [segment for segment in table.segments if not segment.parts]
        if len(unmerged_segments) > MAX_UNMERGED_UPSERTS:
            affected_segments = self._segments(
                name, self._buckets_of(name, self._scan(name, unmerged_segments))
            )
            self._rewrite(
                name,
                affected_segments,
                self._current(name, self._scan(name, affected_segments)),
            )
        return written_df

    def route(
        self,
        rows: DataFrame,
        table_by_route: Mapping[str, str],
        batch_ids: Sequence[str] | None = None,
        replace_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Append each row to the table that ``table_by_route`` maps its ``route`` column to, in one pass.

        Existing rows in ``batch_ids`` that match a new row on ``replace_keys`` are deleted.
        Returns all rows as written, including columns that are not in the target schemas.
        """
        folder = f"{ROUTED}/{uuid.uuid4().hex}"
        batch_partition = (
            {"part": F.col("batch_id")}
            if batch_ids is None and set(table_by_route.values()) <= LAYER_TABLES
            else {}
        )
        _writer(rows.withColumns(batch_partition)).partitionBy(
            "route", *batch_partition
        ).parquet(self.folder.path(folder))

        def register_segments(route: str) -> None:
            name = table_by_route[route]
            path = f"{folder}/route={route}"
            if self.folder.exists(path):
                segments = (
                    self._parts_in(path)
                    if batch_partition
                    else [Segment(path, batch_ids)]
                )
                if replace_keys:
                    self._drop_replaced(
                        name,
                        self._scan(name, segments).select(*replace_keys),
                        batch_ids,
                    )
                self.tables[name].segments += segments

        map_concurrently(self.spark, register_segments, table_by_route)
        return (
            self.spark.read.schema(rows.schema)
            .parquet(self.folder.path(folder))
            .drop(*batch_partition)
        )

    def last_id(self, name: str, column: str) -> int:
        """Return the last allocated id. The table is scanned only once, so ids of deleted rows are not reused."""
        note_key = f"last {name}.{column}"
        if note_key not in self.notes:
            self.notes[note_key] = self.highest(name, column)
        return self.notes[note_key]

    def reserve_ids(self, name: str, column: str, count: int) -> int:
        """Reserve ``count`` ids and return the id immediately before the reserved range."""
        last_id = self.last_id(name, column)
        self.notes[f"last {name}.{column}"] = last_id + count
        return last_id

    def _write(
        self, name: str, rows: DataFrame, batch_ids: Sequence[str] | None = None
    ) -> Segment:
        segment = Segment(f"{name}/{uuid.uuid4().hex}", batch_ids)
        _writer(_conform_to_schema(rows, self.tables[name].columns)).parquet(
            self.locate(segment)
        )
        return segment

    def _write_parts(self, name: str, rows: DataFrame) -> list[Segment]:
        """Write rows, partitioned by key bucket for keyed tables or by batch for layer tables."""
        table = self._entry(name)
        folder = f"{name}/{uuid.uuid4().hex}"
        if table.keys:
            rows = (
                _conform_to_schema(rows, table.columns)
                .withColumn("part", self._bucket(name))
                .hint("rebalance", "part")
            )
        elif name in LAYER_TABLES:
            rows = _conform_to_schema(rows, table.columns).withColumn(
                "part", F.col("batch_id")
            )
        else:
            return [self._write(name, rows)]
        _writer(rows).partitionBy("part").parquet(self.folder.path(folder))
        return self._parts_in(folder)

    def _parts_in(self, folder: str) -> list[Segment]:
        partitions = (
            name.removeprefix("part=")
            for name in self.folder.names(folder)
            if name.startswith("part=")
        )
        return [
            Segment(
                f"{folder}/part={part}",
                None if part == _NULL_PARTITION else [unquote(part)],
            )
            for part in partitions
        ]

    def _rewrite(
        self, name: str, old_segments: Sequence[Segment], rows: DataFrame
    ) -> None:
        retained_segments = [
            segment for segment in self._segments(name) if segment not in old_segments
        ]
        self.tables[name].segments = retained_segments + self._write_parts(name, rows)

    def _drop_replaced(
        self, name: str, keys_df: DataFrame, batch_ids: Sequence[str] | None
    ) -> None:
        """If the batches contain any key in ``keys_df``, rewrite their segments without those keys."""
        candidate_segments = self._segments(name, batch_ids)
        existing_df = self._scan(name, candidate_segments)
        if (
            candidate_segments
            and not existing_df.filter(in_batches(batch_ids))
            .join(keys_df, keys_df.columns, "left_semi")
            .isEmpty()
        ):
            self._rewrite(
                name,
                candidate_segments,
                existing_df.join(keys_df, keys_df.columns, "left_anti"),
            )


class Warehouse:
    """The warehouse at ``location``. Each table supports one writer at a time and any number of readers."""

    transaction_type = Transaction

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        manifests = (
            name for name in self.folder.names(MANIFESTS) if name.endswith(".json")
        )
        self._known_version = int(max(manifests, default="0").removesuffix(".json"))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        version = self._known_version
        while self.folder.exists(_manifest_name(version + 1)):
            version += 1
        self._known_version = version
        if version == 0:
            return Snapshot(self.spark, self.folder, version, self._plain_tables(), {})
        manifest = json.loads(self.folder.read_text(_manifest_name(version)))
        tables = {
            name: Table(
                **{
                    **table,
                    "segments": [Segment(**segment) for segment in table["segments"]],
                }
            )
            for name, table in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.folder, version, tables, manifest["notes"])

    def table(self, name: str, batch_ids: Sequence[str] | None = None) -> DataFrame:
        return self.snapshot().table(name, batch_ids)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes atomically when the block exits, or none of them if it raises."""
        base_snapshot = self.snapshot()
        tx = self.transaction_type(
            self.spark,
            self.folder,
            base_snapshot.version,
            copy.deepcopy(base_snapshot.tables),
            copy.deepcopy(base_snapshot.notes),
        )
        try:
            yield tx
        finally:
            if tx.staging:
                tx.staging.close()
        if (tx.tables, tx.notes) == (base_snapshot.tables, base_snapshot.notes):
            return
        with _COMMIT_LOCK:
            latest_snapshot = self.snapshot()
            tables = _rebase_manifest(
                latest_snapshot.tables, base_snapshot.tables, tx.tables
            )
            self._publish(
                latest_snapshot.version + 1,
                tables,
                _rebase_manifest(latest_snapshot.notes, base_snapshot.notes, tx.notes),
            )

    def create(self, schemas: Mapping[str, Columns] = TABLES) -> None:
        """Initialize a new warehouse with empty tables."""
        self._publish(
            1, {name: Table(dict(columns)) for name, columns in schemas.items()}, {}
        )

    def start_from(self, source: Snapshot) -> None:
        """Initialize a new warehouse as a shallow clone of ``source``, sharing its files but never modifying them."""
        tables = copy.deepcopy(source.tables)
        for table in tables.values():
            for segment in table.segments:
                segment.path = source.locate(segment)
        self._publish(1, tables, source.notes)

    def _plain_tables(self) -> dict[str, Table]:
        files = set(self.folder.names())
        return {
            name: Table(
                dict(columns),
                [Segment(f"{name}.parquet")] if f"{name}.parquet" in files else [],
            )
            for name, columns in TABLES.items()
        }

    def _publish(
        self, version: int, tables: Mapping[str, Table], notes: Mapping[str, Any]
    ) -> None:
        entries = {name: asdict(table) for name, table in tables.items()}
        manifest = json.dumps({"version": version, "tables": entries, "notes": notes})
        try:
            self.folder.publish_text(_manifest_name(version), manifest)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Version {version} of {self.folder.uri} already exists"
            ) from error
        log.info("Published version %d of %s", version, self.folder.uri)


def read_tables(spark: SparkSession, location: str) -> Snapshot:
    """Return the latest snapshot at ``location``. Without a manifest, core tables with no files are omitted."""
    snapshot = Warehouse(spark, location).snapshot()
    if snapshot.version == 0:
        if not any(map(snapshot.has_files, snapshot.tables)):
            raise FileNotFoundError(f"No warehouse at {location}")
        for name in CORE_TABLES:
            if not snapshot.has_files(name):
                del snapshot.tables[name]
    return snapshot


def output_warehouse(spark: SparkSession, output: str | None = None) -> Warehouse:
    """Return the warehouse at ``output``, defaulting to a new one in scratch space."""
    return Warehouse(spark, output or scratch_location(spark, "warehouse"))


def branch(spark: SparkSession, location: str, output: str | None = None) -> Warehouse:
    """Shallow-clone the warehouse at ``location`` to ``output``, without copying data files."""
    warehouse = output_warehouse(spark, output)
    warehouse.start_from(read_tables(spark, location))
    return warehouse


def in_batches(batch_ids: Sequence[str] | None) -> Column:
    """Return a predicate matching rows in the given batches, or all rows if ``batch_ids`` is None."""
    return F.lit(True) if batch_ids is None else F.col("batch_id").isin(list(batch_ids))


def _manifest_name(version: int) -> str:
    return f"{MANIFESTS}/{version:012d}.json"


def _rebase_manifest(
    current: Mapping[str, Any], base: Mapping[str, Any], pending: Mapping[str, Any]
) -> dict[str, Any]:
    """Apply a transaction's changes on top of commits made since it began, raising on conflict."""
    changes = {
        name: entry for name, entry in pending.items() if entry != base.get(name)
    }
    conflicts = [name for name in changes if current.get(name) != base.get(name)]
    if conflicts:
        raise ConcurrentWriteError(f"Another job has changed {', '.join(conflicts)}")
    return {**current, **changes}


def _writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.options(**COMPACT_PARQUET)


def _conform_to_schema(rows: DataFrame, columns: Columns) -> DataFrame:
    """Select and cast ``columns`` in schema order, filling missing columns with null."""
    existing_columns = set(rows.columns)
    expressions = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in columns
    }
    return rows.selectExpr(
        *(
            f"CAST({expressions[name]} AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
    )
