"""Test helpers for small synthetic corpora, with words built from random syllables."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
SYLLABLES = {
    "aa": "ta ko mi na ru se lo pi".split(),
    "bb": "sch ber ung tz äl gör ich pf".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 !!",
    "a b   c\x00d",
    "😀 é İ ß 中文",
    "x" * 30_000,
]


def random_words(seed, count: int, lang: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(seed, count: int, lang: str = "aa") -> str:
    return " ".join(random_words(seed, count, lang))


def apply_random_edits(words: list[str], seed, n_edits: int) -> list[str]:
    """Return a copy of the words with random substitutions, insertions and deletions."""
    rng, result = random.Random(seed), list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(result))
        result[index : index + 1] = rng.choice(
            [[f"new{rng.randrange(9)}"], [result[index], "extra"], []]
        )
    return result


def arrow_table(name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def table(spark, name: str, rows):
    """Create a DataFrame from tuples in schema order. Missing columns are null."""
    return spark.createDataFrame(arrow_table(name, rows))


def documents(spark, texts):
    return table(spark, "documents", enumerate(texts))


def with_extra_columns(df, *names: str):
    """Add string columns that may collide with an operator's column names, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "odd.name"))
    )


def write_corpus(folder: Path, **tables) -> str:
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def stored(location: str, name: str) -> list[dict]:
    return pq.read_table(f"{location}/{name}.parquet").to_pylist()


def keyed(df, key: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def run_sql(location: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{location}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table().to_pylist()
