import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm import frames, language, shingles


def test_rank_bucket_peak_memory_is_below_input_size():
    tokens = np.arange(shingles.BUCKET_SHINGLES, dtype="<i8").reshape(400, -1)
    tokens[-1, -1] = 7
    packed = [
        row.view(np.uint8).reshape(-1, 8)[:, : shingles.TOKEN_BYTES].tobytes()
        for row in tokens
    ]
    set_ids = [
        np.full(len(row), set_id, np.int64).tobytes()
        for set_id, row in enumerate(tokens)
    ]
    bucket = pa.table({"tokens": packed, "set_ids": set_ids})
    tracemalloc.start()
    try:
        ranked = shingles._rank_bucket(bucket, pd.Series([4096], index=[9]))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert ranked.to_pydict() == {
        "set_id": [0, 0, 399],
        "rank": [3 << 56 | 7, 36 << 56 | 9, 3 << 56 | 7],
    }
    assert peak < bucket.nbytes


def test_count_words_releases_memory_after_each_batch(monkeypatch):
    events = []
    monkeypatch.setattr(frames, "release_memory", lambda: events.append("released"))
    batches = (
        pa.record_batch({"lang": ["en"], "text": [text]}) for text in ("one", "two")
    )
    for counts in language._count_words(batches):
        events.extend(counts["feature"].to_pylist())
    assert events == ["one", "released", "two", "released"]
