"""Tests for caches that persist across tasks in a Python worker."""

import os
import uuid

import pyarrow as pa
from pyspark.sql.functions import col

from emberline.llm import batches
from emberline.llm.segments import SegmentEncoder, pack


def test_tasks_on_same_worker_reuse_cached_value(spark):
    get_cached_value = batches.cache_per_worker(lambda: uuid.uuid4().hex)

    @batches.batch_udf("string")
    def get_worker_state(slices):
        return (
            pa.repeat(f"{os.getpid()} {get_cached_value()}", len(texts))
            for texts in slices
        )

    n_tasks = 40
    rows = (
        spark.range(0, n_tasks, 1, n_tasks)
        .select(get_worker_state(col("id").cast("string")))
        .collect()
    )
    worker_pids, values = map(
        set, zip(*(text.split() for (text,) in rows), strict=True)
    )
    assert len(values) == len(worker_pids) < n_tasks


def test_full_cache_admits_newly_frequent_words(monkeypatch):
    monkeypatch.setattr("emberline.llm.segments.CACHE_BYTES", 2000)
    encode_calls = []

    def encode_segments(segments):
        encode_calls.append(segments)
        return (pack(map(ord, segment)) for segment in segments)

    encoder = SegmentEncoder(encode_segments, [])
    texts = [f"{'the' if i < 50 else 'der'} rare{i}" for i in range(150)]
    assert [
        bytes(encoder.encode(pa.array([text]))[0].as_py()).decode() for text in texts
    ] == texts
    assert sum("the" in segments for segments in encode_calls) == 1
    assert "der" in encode_calls[51] and "der" not in encode_calls[-1]
