"""Helpers for building test tables and comparing results. All people, shops and contact details are fictional."""

from __future__ import annotations

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyhouse import model

ABSENT = object()
START = datetime(2026, 3, 1, tzinfo=UTC)
STORED_TABLES = model.CORE_TABLES
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    model.MONEY_TYPE: pa.decimal128(12, 2),
    model.RATING_TYPE: pa.decimal128(3, 2),
}


def order(**overrides) -> str:
    """Build a valid order as JSON. Keyword arguments override a field or nested section; ``ABSENT`` removes it."""
    document = {
        "order_id": "ORD-1",
        "sold_at": "2026-03-01T09:15:00Z",
        "quantity": 2,
        "price": 10.5,
        "discount": 1.0,
        "tax": 0.25,
        "customer": {
            "customer_id": "C-1",
            "customer_name": "Ada Vel",
            "membership": "Regular",
        },
        "product": {
            "product_id": "P-1",
            "product_name": "Plain Mug",
            "quantity_in_stock": 7,
        },
        "retailer": {
            "retailer_id": "R-1",
            "retailer_name": "Corner Shop",
            "rating": 4.5,
        },
        "address": {
            "street": "1 Elm Lane",
            "commune_ward": "North",
            "province_city": "Alder City",
        },
        "payment": {"payment_type": "Credit", "method_provider": "Anycard"},
    }
    for name, value in overrides.items():
        section, _, key = (
            model.ORDER_FIELDS[name].path if name in model.ORDER_FIELDS else name
        ).rpartition(".")
        parent = document.get(section) if section else document
        if isinstance(parent, dict):
            parent[key] = value
            if value is ABSENT:
                del parent[key]
    return json.dumps(document, ensure_ascii=False)


def make_source_row(
    doc_seq: int, payload: str | None, mongo_id=ABSENT, hours: float = 0
) -> dict:
    """Build a source row. By default, each ``doc_seq`` gets a distinct ``mongo_id``."""
    document_id = f"doc-{doc_seq}" if mongo_id is ABSENT else mongo_id
    written_at = START + timedelta(hours=hours)
    return {
        "doc_seq": doc_seq,
        "mongo_id": document_id,
        "written_at": written_at,
        "payload": payload,
    }


def make_source_rows(*payloads: str | None) -> list[dict]:
    return [
        make_source_row(doc_seq, payload) for doc_seq, payload in enumerate(payloads)
    ]


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema({c: _ARROW_TYPES[dtype] for c, dtype in model.TABLES[name].items()}),
    )


def source(spark, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(model.SOURCE, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each warehouse table as a single Parquet file. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in STORED_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    naive_fields = [
        (c.name, pa.timestamp("us") if pa.types.is_timestamp(c.type) else c.type)
        for c in table.schema
    ]
    return table.cast(pa.schema(naive_fields)).to_pylist()


def by_key(df: DataFrame, key_col: str, value_col: str) -> dict:
    rows = records(df.select(key_col, value_col))
    values_by_key = {row[key_col]: row[value_col] for row in rows}
    assert len(values_by_key) == len(rows), f"{key_col} is not unique"
    return values_by_key


def run_sql(location: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in STORED_TABLES:
            connection.read_parquet(f"{location}/{name}.parquet").create_view(name)
        return records(connection.sql(statement).to_arrow_table())


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats to ten significant digits."""

    def to_multiset(rows) -> Counter:
        rows = records(rows) if isinstance(rows, DataFrame) else rows
        return Counter(
            tuple(
                sorted((name, _normalize_float(value)) for name, value in row.items())
            )
            for row in rows
        )

    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra, missing = (
        sorted(rows, key=repr)[:3]
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert not extra and not missing, f"surplus rows {extra}\nmissing rows {missing}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, excluding the initial AQE plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def to_money(amount: float | str) -> Decimal:
    return Decimal(str(amount)).quantize(Decimal("0.01"))


def _normalize_float(value):
    return float(f"{value:.10g}") if isinstance(value, float) else value
