import math
import zlib
from collections import Counter

import pytest

from tallyhouse.llm import language
from tallyhouse.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_language,
)
from tallyhouse.llm.queries import language_predictions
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

TRAINING = [
    (doc_id, random_text(doc_id, 60, lang), lang)
    for doc_id, lang in enumerate(["aa", "bb"] * 3)
]
MIN_FREQUENCY = 0.006


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING, (7, None, "aa"), (8, "unlabelled words", None), (9, "123", "cc")]
    return fit_language_model(
        with_extra_columns(table(spark, "documents", rows), "uses"),
        min_frequency=MIN_FREQUENCY,
    )


def features(word: str, level: int) -> list[str]:
    padded = f" {word} " if level > 1 else word
    return (
        [padded[i : i + level] for i in range(len(padded) - level + 1)]
        if level
        else [word]
    )


def reference_gains(lang: str, level: int) -> dict[str, float]:
    training_words = [
        word for _, text, label in TRAINING if label == lang for word in text.split()
    ]
    counts = Counter(
        feature for word in training_words for feature in features(word, level)
    )
    frequencies = {feature: count / counts.total() for feature, count in counts.items()}
    floor = language.UNSEEN_DISCOUNT * MIN_FREQUENCY
    return {
        feature: math.log(freq / floor)
        for feature, freq in frequencies.items()
        if freq >= MIN_FREQUENCY
    }


def reference_margin(word: str) -> float:
    for level in (0, 4, 3, 2, 1):
        aa_gains, bb_gains = reference_gains("aa", level), reference_gains("bb", level)
        if known := [
            feature
            for feature in features(word, level)
            if feature in aa_gains or feature in bb_gains
        ]:
            return sum(
                aa_gains.get(feature, 0) - bb_gains.get(feature, 0) for feature in known
            ) / len(known)
    raise AssertionError(word)


def test_backoff_matches_reference(spark, model):
    texts = [
        "ta",
        "sch",
        "Ta, SCH tz",
        "takomisch",
        "berungta ruru",
        "qäq",
        "qtaq qqkq",
        "pi pf",
    ]
    actual = keyed(identify_language(documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        margins = [
            reference_margin(word) for word in text.lower().replace(",", "").split()
        ]
        margin = sum(margins) / math.sqrt(len(margins))
        assert actual[doc_id]["lang_pred"] == ("aa" if margin >= 0 else "bb")
        assert actual[doc_id]["score"] == pytest.approx(
            1 / (1 + math.exp(-abs(margin))), rel=1e-5
        )


def test_handles_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, "中文", random_text(1, 400_000, "bb"), "ta ko", "ta ko"]
    docs = with_extra_columns(documents(spark, texts), "score", "LANG_PRED", "row")
    actual = keyed(identify_language(docs, model))
    predictions = {
        texts[doc_id]: (row["lang_pred"], row["score"])
        for doc_id, row in actual.items()
    }
    assert model.languages == ["aa", "bb"] and len(actual) == len(texts)
    assert {
        predictions[text] for text in (None, "", EDGE_CASE_TEXTS[2], "12 345 !!")
    } == {("und", 0)}
    assert predictions["中文"] == ("aa", 0) and predictions[texts[-3]] == ("bb", 1)
    identified = drop_unidentified(docs, model)
    assert identified.columns == docs.columns
    assert set(keyed(identified)) == {
        doc_id for doc_id, row in actual.items() if row["score"] >= language.MIN_SCORE
    }
    assert predictions["ta ko"][1] > 0.99


def test_model_without_labels_predicts_und_and_keeps_texts_with_words(spark, tmp_path):
    docs = documents(spark, ["ta ko", "123", None])
    model = fit_language_model(docs)
    assert {
        row["lang_pred"] for row in keyed(identify_language(docs, model)).values()
    } == {"und"}
    assert set(keyed(drop_unidentified(docs, model))) == {0}
    assert language_predictions(spark, write_corpus(tmp_path)).count() == 0


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (n, random_text(n, 30), "secret" if zlib.crc32(b"%d" % n) % 4 == 2 else "aa")
        for n in range(20)
    ]
    actual = keyed(language_predictions(spark, write_corpus(tmp_path, documents=rows)))
    assert [(actual[n]["held_out"], actual[n]["lang_pred"]) for n, *_ in rows] == [
        (r[2] != "aa", "aa") for r in rows
    ]


def test_held_out_accuracy(spark, sample):
    actual = keyed(language_predictions(spark, sample))
    held_out = [
        row for row in stored(sample, "documents") if actual[row["doc_id"]]["held_out"]
    ]
    assert sum(
        actual[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    ) >= 0.98 * len(held_out)
