import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.quality_ranking import (
    fit_ranking_weights,
    build_preference_pairs,
    score_quality,
    compute_strength_quantiles,
)
from tallyhouse.llm.quality_rules import first_failed_rule, learn_rules
from tallyhouse.llm.queries import quality_scores, quality_verdicts
from tallyhouse.llm.text_statistics import with_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    keyed,
    random_text,
    stored,
    table,
    with_extra_columns,
    write_corpus,
)


def reference_counts(text: str | None) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for j in range(3)
            }
        ),
        "n_top_word_repeats": max(Counter(words).values(), default=1) - 1,
    }


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(b"%d" % doc_id) % 5 == 0


@pytest.fixture(scope="module")
def points(spark):
    rows = [
        (n, *row)
        for n, row in enumerate(np.random.default_rng(0).random((3000, 3)).tolist())
    ]
    return spark.createDataFrame(rows, "doc_id long, x double, y double, z double")


@pytest.fixture(scope="module")
def training_copy(sample, tmp_path_factory) -> str:
    """Write a copy of the sample corpus without the held-out labels and return its location."""
    labels = [
        row.values()
        for row in stored(sample, "labels")
        if not is_held_out(row["doc_id"])
    ]
    docs = [row.values() for row in stored(sample, "documents")]
    return write_corpus(
        tmp_path_factory.mktemp("training"), documents=docs, labels=labels
    )


def test_statistics_match_reference_counts(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "A ", "b", "é#", "\n", "\r\n", " ", "<|"], k=n % 40))
        for n in range(2000)
    ]
    texts += [*EDGE_CASE_TEXTS, "a b c", "a b c", "a a a a", random_text(0, 400_000)]
    actual = keyed(
        with_statistics(
            with_extra_columns(documents(spark, texts), "n_words", "symbol_share")
        )
    )
    for doc_id, text in enumerate(texts):
        assert reference_counts(text).items() <= actual[doc_id].items(), text


def test_learns_ground_truth_rules_despite_label_noise(points):
    is_low_quality = ((F.col("x") > 0.6) & (F.col("y") < 0.4)) | (F.col("z") > 0.9)
    labels_df = points.select(
        "doc_id",
        (is_low_quality == (F.col("doc_id") % 25 == 0)).cast("int").alias("quality"),
    )
    rules = learn_rules(points, labels_df.filter("doc_id < 2000"), ["x", "y", "z"])
    assert 2 <= len(rules) <= 6
    assert (
        points.filter("doc_id >= 2000")
        .filter(first_failed_rule(rules).isNotNull() != is_low_quality)
        .count()
        < 25
    )
    assert (
        learn_rules(
            points.repartition(5), labels_df.filter("doc_id < 2000"), ["x", "y", "z"]
        )
        == rules
    )


def test_rules_classify_held_out_documents(spark, sample, training_copy):
    verdicts = keyed(quality_verdicts(spark, training_copy))
    for row in verdicts.values():
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
        assert not (row["kept"] and row["base_failed"])
    held_out = [
        (verdicts[row["doc_id"]], row["quality"])
        for row in stored(sample, "labels")
        if is_held_out(row["doc_id"])
    ]
    is_correct = [
        row["kept"] == quality for row, quality in held_out if not row["base_failed"]
    ]
    assert np.mean(is_correct) >= 0.97


def test_ranking_recovers_true_weights_from_noisy_preferences(spark, points):
    features = np.log1p([row[1:] for row in points.collect()])
    rng = np.random.default_rng(1)
    pairs = rng.integers(len(features), size=(20_000, 2))
    swap_mask = rng.logistic(size=len(pairs)) > (
        features[pairs[:, 0]] - features[pairs[:, 1]]
    ) @ [6, -3, 0]
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    preferences_df = spark.createDataFrame(
        [*pairs.tolist(), [None, 1], [-5, 1]], "winner long, loser long"
    )
    weights = fit_ranking_weights(points, preferences_df, ["x", "y", "z"])
    assert list(weights.values()) == pytest.approx([6, -3, 0], abs=0.3)
    (threshold,) = compute_strength_quantiles(points, weights, [0.25])
    assert (
        0.235
        <= score_quality(points, weights, threshold).filter("predicted = 0").count()
        / len(features)
        <= 0.25
    )


def test_preference_pair_count_is_linear_in_label_count(spark):
    rows = [(n, int(n >= 10)) for n in range(100)] + [
        (200, None),
        (201, 0),
        (201, 1),
        (None, 1),
        (50, 1),
    ]
    pairs = build_preference_pairs(table(spark, "labels", rows), rivals=3).collect()
    assert len(set(pairs)) == len(pairs) == 270
    assert {pair.winner for pair in pairs} == set(range(10, 100)) and {
        pair.loser for pair in pairs
    } == set(range(10))


def test_scores_generalize_to_held_out_documents(spark, sample, training_copy):
    scores = keyed(quality_scores(spark, sample))
    assert scores == keyed(quality_scores(spark, training_copy))
    for doc_id, row in scores.items():
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        assert row["held_out"] == is_held_out(doc_id)
    held_out = [row for row in stored(sample, "labels") if is_held_out(row["doc_id"])]
    assert (
        np.mean(
            [scores[row["doc_id"]]["predicted"] == row["quality"] for row in held_out]
        )
        >= 0.97
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (8, 0), (9, None)], [(8, 0), (9, 1), (99, 1)]]
)
def test_uninformative_labels_add_no_rejections(spark, tmp_path, labels):
    texts = [*EDGE_CASE_TEXTS, random_text(0, 80), random_text(0, 80)]
    location = write_corpus(tmp_path, documents=enumerate(texts), labels=labels)
    assert [
        doc_id
        for doc_id, row in sorted(keyed(quality_verdicts(spark, location)).items())
        if row["kept"]
    ] == [8, 9]
    assert [row.predicted for row in quality_scores(spark, location).collect()] == [
        1
    ] * len(texts)


def test_empty_tables(spark, tmp_path):
    location = write_corpus(tmp_path)
    assert (
        quality_verdicts(spark, location).count()
        == quality_scores(spark, location).count()
        == 0
    )
