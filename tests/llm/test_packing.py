import base64
import random
from collections import Counter, defaultdict

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.packing import pack_best_fit, pack_sequences, compute_training_costs
from tallyhouse.llm.queries import packed_sequences
from tallyhouse.llm.tokens import SPLIT_PATTERN, tokenize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    keyed,
    random_text,
    stored,
    with_extra_columns,
    write_corpus,
)

COSTS = {8: 12, 16: 20, 32: 48}
RANKS = {bytes([byte]): byte for byte in range(256)}
RANKS |= {
    token: 256 + n
    for n, token in enumerate(
        [b"ta", b" ta", b"  ", b"\n\n", b"'s", b"xx", b" \n", b"\xc2\xa0"]
    )
}


def reference_best_fit(lengths: list[int]) -> list[int]:
    """Return each bin's remaining capacity after best-fit packing, before downsizing."""
    remaining = []
    for index, length in enumerate(lengths):
        if not any(space >= length for space in remaining):
            sizes = [size for size in COSTS if size >= length]
            remaining.append(
                min(
                    sizes,
                    key=lambda size: COSTS[size] / min(size, sum(lengths[index:])),
                )
            )
        remaining[
            remaining.index(min(space for space in remaining if space >= length))
        ] -= length
    return remaining


def unpack_sequences(sequences: list[dict]) -> dict[int, list[int]]:
    doc_chunks = defaultdict(list)
    for sequence in sequences:
        tokens = iter(sequence["token_ids"])
        assert (
            sum(sequence["lengths"])
            == len(sequence["token_ids"])
            == sequence["n_tokens"]
            <= sequence["capacity"]
        )
        for doc_id, start, length in zip(
            sequence["doc_ids"], sequence["starts"], sequence["lengths"]
        ):
            doc_chunks[doc_id].append((start, [next(tokens) for _ in range(length)]))
    return {
        doc_id: [token for _, chunk in sorted(chunks) for token in chunk]
        for doc_id, chunks in doc_chunks.items()
    }


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_best_fit_matches_reference_and_downsizes_bins(lengths):
    lengths.sort(reverse=True)
    assignments, capacities = pack_best_fit(lengths, COSTS)
    assert len(capacities) == len(reference_best_fit(lengths))
    for bin_id, capacity in enumerate(capacities):
        load = sum(
            length
            for length, assigned_bin in zip(lengths, assignments)
            if assigned_bin == bin_id
        )
        assert capacity == min(size for size in COSTS if size >= load)


def test_best_fit_selects_cheapest_capacity_and_tightest_bin():
    assert pack_best_fit([20, 14, 8, 8, 8, 3, 2], COSTS) == (
        [0, 1, 0, 2, 2, 0, 1],
        [32, 16, 16],
    )
    assert pack_best_fit([10, 10, 7, 6, 6], COSTS) == ([0, 1, 2, 1, 0], [16, 16, 8])


def test_tokenize_matches_whole_text_encoding(spark, tmp_path):
    (tmp_path / "ranks").write_bytes(
        b"\n".join(base64.b64encode(token) + b" %d" % n for token, n in RANKS.items())
    )
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["ta", " ", " ", "\n", "'s", "é", " ", "7", "."], k=n % 30))
        for n in range(2000)
    ]
    texts += [*EDGE_CASE_TEXTS, random_text(0, 400_000), "x" * 2_000_000]
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
    )
    actual = keyed(
        tokenize(
            with_extra_columns(documents(spark, texts), "token_ids"),
            str(tmp_path / "ranks"),
        )
    )
    assert actual.pop(len(texts) - 1)["token_ids"] == [RANKS[b"xx"]] * 1_000_000 + [
        len(RANKS)
    ]
    for doc_id, row in actual.items():
        assert row["token_ids"] == [
            *encoding.encode_ordinary(texts[doc_id] or ""),
            len(RANKS),
        ]


def test_packing_round_trips_document_tokens(spark):
    tokens = {
        n: list(range(n, n + length))
        for n, length in enumerate([5000, 32, 33, 64, *[1, 7, 7, 12] * 40])
    }
    rows = [*tokens.items(), (None, [1, 2]), (-1, None), (-2, []), (-3, [9]), (-3, [9])]
    tokenised = with_extra_columns(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"),
        "pool",
        "start",
    )
    sequences = keyed(pack_sequences(tokenised, COSTS, pools=3), "sequence_id")
    assert unpack_sequences(list(sequences.values())) == {
        **tokens,
        None: [1, 2],
        -3: [9, 9],
    }
    assert {
        start % 32 for sequence in sequences.values() for start in sequence["starts"]
    } == {0}
    assert sequences == keyed(
        pack_sequences(tokenised.repartition(5), COSTS, pools=3), "sequence_id"
    )
    with pytest.raises(ValueError):
        pack_sequences(tokenised, {}, pools=1)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_duplicate_ids_are_distributed_across_pools(spark, doc_id):
    rows = [(doc_id, [0] * 31 + [n]) for n in range(400)]
    tokenised = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    pool_counts = Counter(
        row.sequence_id >> 32
        for row in pack_sequences(tokenised, COSTS, pools=4).collect()
    )
    assert pool_counts.total() == 400 and max(pool_counts.values()) < 150


def test_sample_packing_efficiency(spark, sample, tmp_path):
    sequences = packed_sequences(spark, sample).toArrow().to_pylist()
    assert set(unpack_sequences(sequences)) == {
        row["doc_id"] for row in stored(sample, "documents")
    }
    assert {row["capacity"] for row in sequences} <= set(compute_training_costs())
    assert sum(row["n_tokens"] for row in sequences) > 0.99 * sum(
        row["capacity"] for row in sequences
    )
    assert packed_sequences(spark, write_corpus(tmp_path)).count() == 0
