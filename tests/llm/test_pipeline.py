"""Tests for the corpus pipeline. The email address in the test documents is fictitious."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.operators.scratch import materialize
from tests.llm.support import (
    keyed,
    random_text,
    table,
    with_extra_columns,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    item = random_text("item", 20)
    long_text = random_text("long", 20_000)
    rows = [
        (0, random_text(0, 200), "aa"),
        (1, random_text(1, 200, "bb"), "bb"),
        (2, long_text, None),
        (3, None, "aa"),
        (4, "", None),
        (5, "中文 中文", None),
        (6, random_text(0, 200).upper(), "aa"),
        (7, long_text + " ta", "aa"),
        (8, f"{random_text(8, 90)} {item}", "aa"),
        (9, f"{random_text(9, 90)} ann@example.org", "aa"),
    ]
    location = write_corpus(tmp_path, documents=rows, benchmark=[(0, item)])
    docs = source = with_extra_columns(
        spark.read.parquet(f"{location}/documents.parquet"), "score", "matches", "spans"
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected_ids in zip(
        filters, [{0, 1, 2, 6, 7, 8, 9}, {0, 1, 2, 8, 9}, {0, 1, 2, 9}, {0, 1, 2, 9}]
    ):
        docs = materialize(stage(spark, docs, location))
        assert docs.dtypes == source.dtypes and set(keyed(docs)) == expected_ids
    masked = keyed(docs)[9]
    assert masked["text"] == f"{random_text(9, 90)} [EMAIL]" and masked[
        "n_chars"
    ] == len(masked["text"])
    assert {
        doc_id
        for row in pack(spark, docs, location).collect()
        for doc_id in row.doc_ids
    } == {0, 1, 2, 9}


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [1, 1, 2, None]),
        ("jaccard_join", [1, 1, None, 3, 4, None]),
        ("decontamination", [1, 1, 2, None, 3, 4, None]),
        ("pii", [1, 1, 2, None, 3, 4, None]),
        ("packing", [1, 1, 2, None, 3, 4, None]),
    ],
)
def test_each_stage_handles_nulls_and_duplicate_rows(spark, tmp_path, name, kept):
    text = random_text(0, 80)
    rows = [
        (1, text, "aa"),
        (1, text, "aa"),
        (2, text),
        (None, text),
        (3, None, "aa"),
        (4, ""),
        (),
    ]
    result = dict(corpus_pipeline.STAGES)[name](
        spark, table(spark, "documents", rows), write_corpus(tmp_path)
    )
    doc_ids = result.selectExpr("explode(doc_ids)" if name == "packing" else "doc_id")
    assert Counter(doc_id for (doc_id,) in doc_ids.collect()) == Counter(kept)


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
