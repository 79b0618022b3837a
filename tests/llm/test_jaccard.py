import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.definitions import load_definition
from tallyhouse.llm import jaccard, shingles
from tallyhouse.llm.jaccard import (
    drop_near_duplicates,
    count_similar_documents,
    group_near_duplicates,
    find_similar_pairs,
)
from tallyhouse.llm.queries import near_duplicate_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    keyed,
    random_text,
    run_sql,
    table,
    with_extra_columns,
    random_words,
)
from tests.support import assert_same_rows


def shingle_set(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_links(texts, threshold: str, width: int) -> set[tuple[int, int]]:
    sets = enumerate(shingle_set(text, width) for text in texts)
    return {
        (i, j)
        for (i, a), (j, b) in combinations(sets, 2)
        if a and len(a & b) >= Fraction(threshold) * len(a | b)
    }


def brute_force_groups(texts, threshold: str, width: int) -> list[dict]:
    component_ids = list(range(len(texts)))
    for left, right in brute_force_links(texts, threshold, width):
        low, high = sorted((component_ids[left], component_ids[right]))
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    sizes = [len(shingle_set(text, width)) for text in texts]
    return [
        {"doc_id": n, "n_shingles": sizes[n], "component_id": component_ids[n]}
        for n in range(len(texts))
    ]


def make_near_duplicate_corpus() -> list[str | None]:
    """Build clusters that omit their source text, a long chain, a shared template, and pairs at the threshold."""
    clusters = [
        apply_random_edits(random_words(base, 70), (base, n).__repr__(), 1 + n % 3)
        for base in range(3)
        for n in range(45)
    ]
    chain = [
        random_words("chain", 300)[start : start + 60] for start in range(0, 200, 5)
    ]
    templated = [
        random_words("template", 80) + random_words(n, n % 16) for n in range(40)
    ]
    boundary_cases = [random_words("edge", 104)[:length] for length in (104, 84, 67)]
    texts = [
        " ".join(words) for words in (*clusters, *chain, *templated, *boundary_cases)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\nTWO ",
        "one two three",
        "É a",
        "é a",
        *texts[:5],
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.fixture
def small_blocks(as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 4)
    monkeypatch.setattr(shingles, "HOT_SHINGLE_SETS", 30)
    monkeypatch.setattr(shingles, "BUCKET_SHINGLES", 3000)


@pytest.mark.parametrize("threshold, width", [("0.8", 5), ("0.9", 2)])
def test_groups_match_brute_force(spark, small_blocks, threshold, width):
    texts = make_near_duplicate_corpus()
    docs = with_extra_columns(
        documents(spark, texts), "rank", "size", "group", "text_hash"
    ).repartition(3)
    assert_same_rows(
        group_near_duplicates(docs, float(threshold), width),
        brute_force_groups(texts, threshold, width),
    )


def test_pairs_and_link_counts_match_brute_force(spark, small_blocks):
    texts = make_near_duplicate_corpus()
    links = brute_force_links(texts, "0.8", 5)
    result = find_similar_pairs(documents(spark, texts))
    counts = keyed(count_similar_documents(result))
    assert {n: row["n_links"] for n, row in counts.items()} == {
        n: sum(n in link for link in links) for n in counts
    }
    class_links = sorted(
        link
        for link in links
        if all(counts[doc_id]["class_id"] == doc_id for doc_id in link)
    )
    assert (
        sorted((row.left_id, row.right_id) for row in result.pairs.collect())
        == class_links
    )


def test_large_group_verifies_few_candidate_pairs(spark, as_if_large, monkeypatch):
    verified_pairs = []
    original_verify = jaccard._verified

    def verify_and_record(pairs, *args):
        verified_pairs.extend(pairs.collect())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_and_record)
    original = random_words("group", 150)
    texts = [
        " ".join([*original[: n % 150], f"own{n}", *original[n % 150 + 1 :]])
        for n in range(2000)
    ]
    assert group_near_duplicates(documents(spark, texts)).filter(
        "component_id = 0"
    ).count() == len(texts)
    assert (
        len({pair[:2] for pair in verified_pairs})
        == len(verified_pairs)
        < 3 * len(texts)
    )


def test_deduplication_handles_duplicate_and_null_ids(spark):
    long_text = random_text("long", 100_000)
    rows = [
        (1, long_text),
        (1, long_text),
        (2, long_text + " more"),
        (None, long_text),
        (3, "a"),
        (3, "b"),
        (4, None),
    ]
    docs = with_extra_columns(
        table(spark, "documents", rows), "_word", "_bits", "component_id"
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert sorted(str(row.doc_id) for row in deduped.select("doc_id").collect()) == [
        "1",
        "1",
        "3",
        "3",
        "4",
        "None",
    ]


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_sample_matches_sql_definition(spark, sample):
    assert_same_rows(
        near_duplicate_components(spark, sample),
        run_sql(sample, load_definition("near_duplicate_components")),
    )


@settings(deadline=None, database=None)
@given(*[st.sets(st.integers(0, 90), min_size=1, max_size=70)] * 2)
def test_suffix_bound_is_an_upper_bound(left, right):
    bound = jaccard.suffix_overlap_bound(
        np.array(sorted(left)), np.array(sorted(right))
    )
    assert len(left & right) <= bound <= min(len(left), len(right))


def test_suffix_bound_prunes():
    assert jaccard.suffix_overlap_bound(np.arange(100), np.arange(60, 160)) == 40
