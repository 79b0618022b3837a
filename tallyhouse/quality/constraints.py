"""Post-load validation of relational constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import total
from tallyhouse.model import (
    AMOUNT_FIELDS,
    BATCH_RUNS,
    BRONZE,
    CHECK_RESULTS,
    DATE,
    DEAD_LETTERS,
    DIMENSIONS,
    FACT_COLUMNS,
    FACTS,
    JOB_AUDIT,
    ORDER_FIELDS,
    REJECTED,
    SILVER,
    TABLES,
)
from tallyhouse.operators.merge import union_by_name
from tallyhouse.sources.warehouse import Snapshot, read_tables


@dataclass(frozen=True)
class Constraint:
    kind: ClassVar[str]
    table: str
    column: str


@dataclass(frozen=True)
class Unique(Constraint):
    """Non-null values must be unique in each group defined by the ``within`` columns."""

    kind = "unique"
    within: tuple[str, ...] = ()


@dataclass(frozen=True)
class ForeignKey(Constraint):
    """Every non-null value must exist in the column of the same name in ``parent``."""

    kind = "reference"
    parent: str


@dataclass(frozen=True)
class Rule(Constraint):
    """A CHECK constraint: the column must satisfy a SQL ``condition`` such as ``> 0``."""

    kind = "check"
    condition: str


@dataclass(frozen=True)
class NotNull(Rule):
    kind = "not_null"
    condition: str = "IS NOT NULL"


RELATION_CONSTRAINTS = (
    Unique(BRONZE, "mongo_id", within=("batch_id",)),
    *(Unique(table, "bronze_id") for table in (SILVER, REJECTED)),
    *(
        ForeignKey(table, "batch_id", BATCH_RUNS)
        for table in (BRONZE, SILVER, REJECTED, FACTS)
    ),
    *(ForeignKey(table, "bronze_id", BRONZE) for table in (SILVER, REJECTED)),
    ForeignKey(FACTS, "silver_id", SILVER),
    *(ForeignKey(FACTS, dimension.key, dimension.table) for dimension in DIMENSIONS),
    *(Rule(table, "quantity", "> 0") for table in (SILVER, FACTS)),
    *(
        Rule(table, amount, ">= 0")
        for table in (SILVER, FACTS)
        for amount in AMOUNT_FIELDS
    ),
    Rule(BATCH_RUNS, "status", "IN ('running', 'failed', 'success')"),
)

# Non-nullable columns of each table. The first one is its primary key.
_REQUIRED_COLUMNS = {
    BATCH_RUNS: [
        "batch_id",
        "job_name",
        "source_database",
        "source_collection",
        "started_at",
        "status",
        *(name for name in TABLES[BATCH_RUNS] if name.endswith("_count")),
    ],
    BRONZE: [name for name in TABLES[BRONZE] if name != "doc_seq"],
    SILVER: [
        name
        for name in TABLES[SILVER]
        if name not in ORDER_FIELDS or ORDER_FIELDS[name].required
    ],
    REJECTED: [name for name in TABLES[REJECTED] if name != "order_id"],
    FACTS: list(FACT_COLUMNS),
    **{
        dimension.table: [
            name
            for name in TABLES[dimension.table]
            if dimension is DATE
            or name not in dimension.attributes
            or name == f"{dimension.name}_name"
        ]
        for dimension in DIMENSIONS
    },
}
KEY_CONSTRAINTS = (
    *(Unique(table, columns[0]) for table, columns in _REQUIRED_COLUMNS.items()),
    *(
        Unique(d.table, d.natural_key[0], d.natural_key[1:])
        for d in DIMENSIONS
        if d.has_surrogate
    ),
    Unique(DATE.table, "full_date"),
    Unique(CHECK_RESULTS, "check_name", within=("batch_id", "layer")),
    ForeignKey(CHECK_RESULTS, "batch_id", BATCH_RUNS),
    ForeignKey(DEAD_LETTERS, "job_id", JOB_AUDIT),
    Rule(CHECK_RESULTS, "status", "IN ('passed', 'failed')"),
    Rule(CHECK_RESULTS, "severity", "IN ('error', 'warning')"),
    Rule(JOB_AUDIT, "status", "IN ('RUNNING', 'SUCCESS', 'FAILED')"),
    *(
        NotNull(table, column)
        for table, columns in _REQUIRED_COLUMNS.items()
        for column in columns
    ),
)

_LABEL_COLUMNS = ("table_name", "kind", "column_name")


def check_constraints(
    snapshot: Snapshot, constraints: Sequence[Constraint]
) -> DataFrame:
    """Return one row per constraint, with its table's row count and the number of violations."""
    by_table: dict[str, list[Constraint]] = {}
    for constraint in constraints:
        by_table.setdefault(constraint.table, []).append(constraint)
    count_dfs = [
        _count_rule_violations(snapshot.table(name), group)
        for name, group in by_table.items()
    ]
    count_dfs += [
        _count_unique_violations(snapshot.table(c.table), c)
        for c in constraints
        if isinstance(c, Unique)
    ]
    foreign_keys = [c for c in constraints if isinstance(c, ForeignKey)]
    if foreign_keys:
        count_dfs.append(_count_foreign_key_violations(snapshot, foreign_keys))
    totals = (total(name).alias(name) for name in ("checked_count", "failed_count"))
    return union_by_name(count_dfs).groupBy(*_LABEL_COLUMNS).agg(*totals)


def constraint_report(spark: SparkSession, location: str) -> DataFrame:
    """Report violations of referential integrity, per-batch uniqueness and value ranges."""
    return check_constraints(read_tables(spark, location), RELATION_CONSTRAINTS)


def key_constraint_report(spark: SparkSession, location: str) -> DataFrame:
    """Report violations of the unique key, NOT NULL and audit table constraints that the jobs rely on.

    Run this before using tables written by another system.
    """
    return check_constraints(read_tables(spark, location), KEY_CONSTRAINTS)


def _constraint_struct(constraint: Constraint, fields_sql: str) -> Column:
    label_sql = f"'{constraint.table}' AS table_name, '{constraint.kind}' AS kind, '{constraint.column}' AS column_name"
    return F.expr(f"struct({label_sql}, {fields_sql})")


def _count_rule_violations(
    df: DataFrame, constraints: Sequence[Constraint]
) -> DataFrame:
    """Count a table's rows and the violations of all its rules in one scan."""

    def build_counts(constraint: Constraint) -> Column:
        violation_sql = (
            f"NOT ({constraint.column} {constraint.condition})"
            if isinstance(constraint, Rule)
            else "false"
        )
        return _constraint_struct(
            constraint,
            f"count(*) AS checked_count, count_if({violation_sql}) AS failed_count",
        )

    return df.agg(F.array(*map(build_counts, constraints)).alias("counts")).select(
        F.inline("counts")
    )


def _count_unique_violations(df: DataFrame, constraint: Unique) -> DataFrame:
    counts = (
        df.filter(F.isnotnull(constraint.column))
        .groupBy(constraint.column, *constraint.within)
        .count()
    )
    return counts.filter("count > 1").select(
        F.inline(F.array(_constraint_struct(constraint, "count - 1 AS failed_count")))
    )


def _count_foreign_key_violations(
    snapshot: Snapshot, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Check all foreign keys in one anti join, pre-aggregating by value so hot keys do not skew it."""

    def build_reference_sql(fk: ForeignKey) -> str:
        return f"'{fk.parent}.{fk.column}' AS target, string({fk.column}) AS value"

    def read_references(table: str) -> DataFrame:
        fk_structs = (
            _constraint_struct(fk, build_reference_sql(fk))
            for fk in foreign_keys
            if fk.table == table
        )
        return snapshot.table(table).select(F.inline(F.array(*fk_structs)))

    parent_keys = union_by_name(
        snapshot.table(parent).selectExpr(f"inline(array(struct({fields_sql})))")
        for parent, fields_sql in dict.fromkeys(
            (fk.parent, build_reference_sql(fk)) for fk in foreign_keys
        )
    )
    return (
        union_by_name(
            map(read_references, dict.fromkeys(fk.table for fk in foreign_keys))
        )
        .filter("value IS NOT NULL")
        .groupBy(*_LABEL_COLUMNS, "target", "value")
        .agg(F.count("*").alias("failed_count"))
        .join(parent_keys, ["target", "value"], "left_anti")
        .select(*_LABEL_COLUMNS, "failed_count")
    )
