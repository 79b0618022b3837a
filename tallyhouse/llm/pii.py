"""Detect and mask personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors for every PII kind: at-signs, URL schemes, digits and
keywords such as "IBAN". A local parser then expands each anchor to a span and validates it. Runtime
is linear in the text length, even where a regex search would be quadratic.
"""

from collections.abc import Iterator
from functools import partial

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import add_computed_columns, temp_column_name
from tallyhouse.llm.pii_parsers import PII_KINDS

Span = tuple[str, int, int]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and exclusive ``end``, in code points, of each PII match in ``text``.

    Spans are sorted by start, then by kind in ``PII_KINDS`` order. Spans of the same kind never overlap:
    the leftmost match is used, and a candidate that fails validation is not rescanned. A card or phone
    number that fails only because of adjacent digits is reported as ``joined_card`` or ``joined_phone``.
    Null or empty text has no spans. All rows are kept, and an existing ``spans`` column is overwritten.
    """
    schema = "spans array<struct<kind string, start int, end int>>"
    return add_computed_columns(
        docs, lambda texts: {"spans": [spans for _, spans in _scan(texts)]}, schema
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts and other columns are unchanged.
    """
    masked_col = temp_column_name()
    masked_df = add_computed_columns(
        docs, partial(_mask_batch, name=masked_col), f"{masked_col} string"
    )
    return masked_df.withColumn("text", F.coalesce(masked_col, "text")).drop(masked_col)


def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in sorted(
        {anchor for kind in PII_KINDS.values() for anchor in kind.anchors}
    ):
        automaton.add_word(
            anchor,
            (
                len(anchor),
                [name for name, kind in PII_KINDS.items() if anchor in kind.anchors],
            ),
        )
    automaton.make_automaton()
    return automaton


def _scan(texts: pa.Array) -> list[tuple[str, list[Span]]]:
    automaton = _build_automaton()
    precedence = {name: i for i, name in enumerate(PII_KINDS)}
    return [
        (
            text,
            sorted(
                _expand_anchors(text, automaton.iter(lowered)),
                key=lambda span: (span[1], precedence[span[0]]),
            ),
        )
        for text, lowered in zip(texts.to_pylist(), pc.ascii_lower(texts).to_pylist())
    ]


def _expand_anchors(text: str, anchors: Iterator[tuple]) -> Iterator[Span]:
    """Expand the anchors matched by the automaton and yield the valid spans."""
    last_parsed_end = dict.fromkeys(PII_KINDS, 0)
    last_match_end = {}
    for last_idx, (length, kinds) in anchors:
        anchor_start = last_idx + 1 - length
        for kind in kinds:
            if anchor_start >= last_parsed_end[kind] and (
                parsed := PII_KINDS[kind].parse(
                    text, anchor_start, last_idx + 1, last_parsed_end[kind]
                )
            ):
                start, end, is_valid = parsed
                last_parsed_end[kind] = end
                if is_valid and end > last_match_end.get(PII_KINDS[kind].backs_up, 0):
                    last_match_end[kind] = end
                    yield kind, start, end


def _mask_batch(texts: pa.Array, name: str) -> dict:
    """Mask a batch of texts, returning null for unchanged ones to avoid serialising them back to the JVM."""
    return {
        name: [
            _mask_spans(text, spans) if spans else None for text, spans in _scan(texts)
        ]
    }


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
