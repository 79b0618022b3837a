"""Merge cleaned orders into the star schema: six SCD Type 1 dimensions and one fact row per order."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key, utc_date
from tallyhouse.model import (
    DIMENSIONS,
    FACTS,
    LINEAGE_COLUMNS,
    MEASURE_FIELDS,
    Dimension,
)
from tallyhouse.operators.execution import map_concurrently
from tallyhouse.operators.merge import latest, latest_of_few_repeats, union_by_name
from tallyhouse.operators.numbering import assign_surrogate_keys
from tallyhouse.sources.warehouse import Snapshot, Transaction

DimensionFrames = Mapping[str, DataFrame]

# Column holding the version of each row's source order. Its presence marks a star schema as stream-managed.
STREAM_VERSION = "doc_seq"

_SURROGATE_KEY_DIMENSIONS = [
    dimension for dimension in DIMENSIONS if dimension.has_surrogate
]
_KEY_HIGH_WATER_MARKS = "highest dimension keys"


class MixedWritersError(RuntimeError):
    """Raised when batch and streaming writers target the same star schema.

    Batches rank orders by load order and streams by version, so either could overwrite the other's newer rows.
    """


def with_calendar(orders: DataFrame) -> DataFrame:
    """Add the date dimension's columns for the UTC day of ``sold_at``."""
    return orders.withColumn("full_date", utc_date("sold_at")).withColumns(
        {
            "date_key": date_key("full_date"),
            "cal_day": F.dayofmonth("full_date").cast("smallint"),
            "cal_month": F.month("full_date").cast("smallint"),
            "cal_year": F.year("full_date"),
        }
    )


def load_star(tx: Transaction, orders: DataFrame, sequence_col: str) -> None:
    """Upsert a batch of orders into the star schema, as if applied row by row in ``sequence_col`` order.

    Every row contributes to the dimensions, even if a later row supersedes its fact. A batch restates
    most of the data, so the tables are rewritten in full, which avoids merge-on-read.
    """
    facts = load_dimensions_and_build_facts(tx, orders, sequence_col)
    unchanged_facts = tx.table(FACTS).join(
        orders.select("order_id").distinct(), "order_id", "left_anti"
    )
    tx.replace(FACTS, union_by_name([unchanged_facts, facts]))


def load_dimensions_and_build_facts(
    tx: Transaction, orders: DataFrame, sequence_col: str, overwrite: bool = True
) -> DataFrame:
    """Load the dimensions for a batch of orders and return its fact rows without writing them."""
    if STREAM_VERSION in tx.table(FACTS).columns:
        raise MixedWritersError(
            f"A stream keeps the star of {tx.folder.uri}; load batches into another warehouse"
        )
    orders = with_calendar(orders)
    load_dimensions(tx, orders, sequence_col, overwrite=overwrite)
    return build_facts(
        orders, read_dimensions(tx), sequence_col, last_rows=latest_of_few_repeats
    )


def load_dimensions(
    tx: Transaction,
    orders: DataFrame,
    sequence_col: str,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    overwrite: bool = True,
) -> None:
    """Write the next version of each dimension. ``orders`` must have the calendar columns.

    If ``overwrite`` is false, new members are inserted and existing ones are left unchanged.
    """
    max_keys = _get_max_surrogate_keys(tx, dimensions)

    def load_dimension(dimension: Dimension) -> None:
        existing = tx.table(dimension.table)
        tx.replace(
            dimension.table,
            _merge_members(
                existing, orders, dimension, sequence_col, max_keys, overwrite
            ),
        )

    map_concurrently(tx.spark, load_dimension, dimensions)


def claim_for_stream(tx: Transaction) -> None:
    """Prepare the star schema for ``load_increment``. Raise ``MixedWritersError`` if it has batch-loaded facts."""
    if (
        tx.has_files(FACTS)
        and STREAM_VERSION not in tx.tables[FACTS].columns
        and not tx.table(FACTS).isEmpty()
    ):
        raise MixedWritersError(
            f"Batches load the star of {tx.folder.uri}; stream into another warehouse"
        )
    for table in (FACTS, *(dimension.table for dimension in DIMENSIONS)):
        tx.define(table, {STREAM_VERSION: "bigint"})


def load_increment(tx: Transaction, orders: DataFrame, version_col: str) -> None:
    """Upsert a small set of possibly late-arriving orders, writing only the affected rows.

    Facts and dimension members store their source order's bigint ``version_col`` and are overwritten
    only by a higher version, so increments are idempotent and can be applied in any order.
    """
    orders = with_calendar(orders)
    max_keys = _get_max_surrogate_keys(tx, DIMENSIONS)

    def upsert_dimension(dimension: Dimension) -> tuple[str, DataFrame]:
        existing = tx.lookup(
            dimension.table, orders.select(*dimension.natural_key).distinct()
        )
        members = _merge_members(existing, orders, dimension, version_col, max_keys)
        return dimension.name, tx.upsert(
            dimension.table, members, dimension.natural_key, version_col
        )

    dimension_dfs = dict(map_concurrently(tx.spark, upsert_dimension, DIMENSIONS))
    tx.upsert(
        FACTS,
        build_facts(orders, dimension_dfs, version_col),
        ["order_id"],
        version_col,
    )


def build_facts(
    orders: DataFrame,
    dimension_dfs: DimensionFrames,
    sequence_col: str,
    per: Sequence[str] = ("order_id",),
    last_rows: Callable[[DataFrame, Sequence[str], str], DataFrame] = latest,
) -> DataFrame:
    """Build a fact row from the latest record for each ``per`` key, keeping any lineage columns."""
    natural_keys = [name for dimension in DIMENSIONS for name in dimension.natural_key]
    lineage_cols = [name for name in LINEAGE_COLUMNS if name in orders.columns]
    required_cols = dict.fromkeys(
        [*per, sequence_col, *MEASURE_FIELDS, *natural_keys, *lineage_cols]
    )
    facts = with_surrogate_keys(
        last_rows(orders.select(*required_cols), per, sequence_col), dimension_dfs
    )
    return facts.withColumn("loaded_at", F.current_timestamp())


def with_surrogate_keys(orders: DataFrame, dimension_dfs: DimensionFrames) -> DataFrame:
    """Add the five surrogate keys by joining on natural keys. Unmatched keys are null.

    Spark broadcasts a dimension only while its files are small. Larger ones use a shuffle join, and
    since both sides are plain shuffles, adaptive query execution (AQE) splits skewed partitions.
    """
    for dimension in _SURROGATE_KEY_DIMENSIONS:
        key_lookup = dimension_dfs[dimension.name].select(
            dimension.key, *dimension.natural_key
        )
        orders = orders.join(key_lookup, list(dimension.natural_key), "left")
    return orders


def read_dimensions(snapshot: Snapshot) -> DimensionFrames:
    return {
        dimension.name: snapshot.table(dimension.table)
        for dimension in _SURROGATE_KEY_DIMENSIONS
    }


def _merge_members(
    existing: DataFrame,
    orders: DataFrame,
    dimension: Dimension,
    sequence_col: str,
    max_keys: Mapping[str, int],
    overwrite: bool = True,
) -> DataFrame:
    """Return each member with its existing or newly assigned key and the attributes of its latest order.

    With ``overwrite``, incoming rows take precedence unless the existing member has a higher ``sequence_col``.
    The merge is a single aggregation, so a hot key is reduced to one row per task before the shuffle.
    """
    attribute_exprs = (
        f"{source} AS {name}" for name, source in dimension.attributes.items()
    )
    incoming = orders.selectExpr(*dimension.natural_key, *attribute_exprs, sequence_col)
    update_cols = [
        name
        for name in existing.columns
        if name in dimension.attributes or name == sequence_col
    ]
    aggregates = (
        [F.max(dimension.key).alias(dimension.key)] if dimension.has_surrogate else []
    )
    if update_cols:
        sort_key = (
            F.struct(sequence_col)
            if overwrite
            else F.struct(F.isnull(sequence_col), sequence_col)
        )
        aggregates.append(F.max_by(F.struct(*update_cols), sort_key).alias("newest"))
    members = (
        union_by_name([existing, incoming])
        .groupBy(*dimension.natural_key)
        .agg(*aggregates)
    )
    members = members.withColumns(
        {name: F.col(f"newest.{name}") for name in update_cols}
    ).drop("newest")
    if not dimension.has_surrogate:
        return members
    return assign_surrogate_keys(
        members,
        dimension.key,
        dimension.natural_key,
        above=max_keys.get(dimension.key, 0),
    )


def _get_max_surrogate_keys(
    tx: Transaction, dimensions: Sequence[Dimension]
) -> dict[str, int]:
    """Return each surrogate key's high-water mark, above which new keys are assigned.

    Facts written by another system may have orphaned keys. Reusing one would attribute those sales to a
    new member, so the facts are scanned too, but only once: later facts get their keys from the dimensions.
    """
    max_keys = dict(tx.notes.get(_KEY_HIGH_WATER_MARKS, {}))
    surrogate_dims = [dimension for dimension in dimensions if dimension.has_surrogate]
    if not surrogate_dims:
        return max_keys
    key_dfs = [
        tx.unmerged(dim.table).select(dim.key)
        for dim in surrogate_dims
        if tx.has_files(dim.table)
    ]
    if _KEY_HIGH_WATER_MARKS not in tx.notes and tx.has_files(FACTS):
        key_dfs.append(
            tx.unmerged(FACTS).select(
                *(dimension.key for dimension in _SURROGATE_KEY_DIMENSIONS)
            )
        )
    if key_dfs:
        keys = union_by_name(key_dfs)
        for key, max_value in zip(
            keys.columns, keys.agg(*map(F.max, keys.columns)).first()
        ):
            max_keys[key] = max(max_keys.get(key, 0), max_value or 0)
    tx.notes[_KEY_HIGH_WATER_MARKS] = max_keys
    return max_keys
