"""Tokenize texts with a given byte-level BPE vocabulary."""

import base64
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyhouse.llm.frames import iter_slices, text_or_empty

# The standard pre-tokenization pattern for byte-level BPE rank files. Branches without lookahead are grouped for speed.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# The encoder fails on very long runs, so texts are encoded in chunks. Where possible, a chunk ends between
# a word and the following space, because no token can span that boundary.
_CHUNK_RE = re.compile(r"(?s).{1,20000}(?:\Z|(?<=\S)(?= ))|.{20000}")


def tokenize(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Return each row's ``doc_id`` and the ``token_ids`` of its full ``text``, with the end-of-text id appended.

    ``ranks_file`` has one base64 token and its rank per line, and only needs to exist on the driver.
    The end-of-text id is the first id after the vocabulary. Null or empty text produces only that id.
    """
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = docs.sparkSession.sparkContext.broadcast(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )
    texts = docs.select(
        docs["doc_id"].cast("bigint"), text_or_empty("text").alias("text")
    )
    return texts.mapInArrow(
        partial(_encode_batches, ranks=ranks), "doc_id bigint, token_ids array<int>"
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast
) -> Iterator[pa.RecordBatch]:
    encoding = tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={}
    )
    end_of_text = np.array([encoding.n_vocab], np.uint32)

    def encode(text: str) -> np.ndarray:
        encoded_chunks = (
            encoding.encode_to_numpy(chunk, disallowed_special=())
            for chunk in _CHUNK_RE.findall(text)
        )
        return np.concatenate([*encoded_chunks, end_of_text]).view(np.int32)

    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            token_ids = pa.array(
                [encode(text) for text in batch["text"][row_slice].to_pylist()],
                pa.list_(pa.int32()),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "token_ids": token_ids}
            )
