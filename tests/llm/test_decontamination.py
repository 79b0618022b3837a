import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.decontamination import (
    drop_contaminated,
    min_edit_distance,
    match_benchmark,
)
from tallyhouse.llm.queries import benchmark_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    keyed,
    random_text,
    stored,
    table,
    with_extra_columns,
    random_words,
)


def reference_edit_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_edit_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    "error_rate, block_bytes", [(0.2, 2**20), (0.34, 300), (0, 2**20)]
)
def test_matches_equal_brute_force(spark, error_rate, block_bytes):
    items = [random_words(f"item{length}", length) for length in (5, 9, 14, 20, 33)] + [
        ["ta", "ko"] * 6
    ]
    variants = [
        apply_random_edits(item, n, n % 8 * len(item) // 20)
        for n, item in enumerate(items * 12)
    ]
    texts = [
        " ".join(random_words(n, n % 3 * 9) + words + random_words(-n, n % 2 * 9))
        for n, words in enumerate(variants)
    ]
    texts += [
        " ".join(items[3][:10]),
        " ".join(items[3][10:]),
        ",\n".join(items[2]).upper(),
        "ta ko " * 90,
    ]
    benchmark = table(spark, "benchmark", enumerate(map(" ".join, items)))
    actual = keyed(
        match_benchmark(
            documents(spark, texts).coalesce(1),
            benchmark,
            error_rate,
            block_bytes=block_bytes,
        )
    )
    for doc_id, text in enumerate(texts):
        distances = [
            reference_edit_distance(item, re.findall(r"\w+", text.lower()))
            for item in items
        ]
        expected = [
            (n, dist, len(items[n]))
            for n, dist in enumerate(distances)
            if dist <= error_rate * len(items[n])
        ]
        assert [
            tuple(match.values()) for match in actual[doc_id]["matches"]
        ] == expected


def test_handles_edge_case_rows(spark):
    item = random_text("item", 20)
    benchmark = table(
        spark,
        "benchmark",
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "x")],
    )
    docs = with_extra_columns(
        documents(spark, [f"{random_text(0, 300_000)} {item}", *EDGE_CASE_TEXTS]),
        "matches",
    )
    actual = keyed(match_benchmark(docs, benchmark))
    assert [match["item_id"] for match in actual.pop(0)["matches"]] == [None, 1]
    assert [row["matches"] for row in actual.values()] == [[]] * len(EDGE_CASE_TEXTS)
    clean_docs = drop_contaminated(docs.union(docs), benchmark)
    assert clean_docs.dtypes == docs.dtypes and clean_docs.count() == 2 * len(
        EDGE_CASE_TEXTS
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_detects_contamination_in_sample(spark, sample):
    actual = keyed(benchmark_contamination(spark, sample))
    items = stored(sample, "benchmark")
    exact_matches = {
        (doc["doc_id"], item["item_id"])
        for doc in stored(sample, "documents")
        for item in items
        if item["text"] in doc["text"]
    }
    reported = {
        (doc_id, item_id)
        for doc_id, row in actual.items()
        for item_id in row["item_ids"]
    }
    assert (
        exact_matches
        and exact_matches <= reported
        and len(reported) <= 1.2 * len(exact_matches)
    )
