import re
from itertools import pairwise

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import frames
from tallyhouse.llm.words import extract_lowercase_words, split_on_whitespace

TEXTS = st.lists(st.text("aB é́,.'7\t\n\x0b\x1c 中😀", max_size=20), max_size=6)


def decode_words(words) -> list[list[str]]:
    return [
        words.vocabulary.take(words.codes[start:end]).to_pylist()
        for start, end in pairwise(words.bounds)
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenizers_match_reference_regexes(texts):
    batch = pa.array(["skipped", *texts])[1:]
    assert decode_words(split_on_whitespace(batch)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]
    for include_digits, start_chars in ((False, r"\p{L}"), (True, r"\p{L}\p{N}")):
        expected = [
            regex.findall(rf"[{start_chars}][{start_chars}\p{{M}}]*", text.lower())
            for text in texts
        ]
        assert decode_words(extract_lowercase_words(batch, include_digits)) == expected


def test_slices_cover_batch_in_order(monkeypatch):
    monkeypatch.setattr(frames, "SLICE_BYTES", 10)
    texts = ["", "abc", "x" * 35, "", "defghij", "k"]
    chunks = [texts[row_slice] for row_slice in frames.iter_slices(pa.array(texts))]
    assert sum(chunks, []) == texts and len(chunks) > 1 and all(chunks)
    assert not list(frames.iter_slices(pa.array([], pa.string())))
