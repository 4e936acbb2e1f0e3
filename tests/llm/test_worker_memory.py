"""Python workers are reused across tasks, so each step must release its working memory."""

import platform
import re
import time
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from linemill.llm import bpe
from linemill.llm.parcels import apply_per_document
from linemill.llm.tasks import release_memory_after
from linemill.llm.texts import Texts
from linemill.llm.vocabulary import Vocabulary


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="measures the GNU allocator"
)
def test_apply_per_document_releases_freed_memory(spark):
    retained_arrays = []

    def measure_and_allocate(_):
        rss_match = re.search(
            r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text()
        )
        # Retain a few arrays to fragment the heap so it cannot shrink on its own.
        arrays = [np.ones(2**12) for _ in range(2**13)]
        retained_arrays.extend(arrays[::-256])
        return pa.table({"megabytes": [int(rss_match[1]) // 1024]})

    df = spark.range(100).toDF("key").coalesce(1)
    rss_mb = [
        row.megabytes
        for row in apply_per_document(
            df, measure_and_allocate, "megabytes long", 0
        ).collect()
    ]
    assert len(rss_mb) > 1
    assert max(rss_mb) - rss_mb[0] < 50


def test_large_result_is_split_into_small_batches():
    result = pa.table({"number": np.arange(2**20)})
    assert release_memory_after(result) == result
    assert (
        max(batch.nbytes for batch in release_memory_after(result).to_batches()) < 2**20
    )
    assert release_memory_after(result[:0]) == result[:0]


def test_word_cache_has_low_memory_overhead():
    vocabulary = Vocabulary.read(bpe.default_tokenizer())
    words = [f" w{i}".encode() for i in range(20_000)]
    expected = vocabulary.encode(words)
    vocabulary.lay_out(expected)
    texts = Texts.of(pa.array([b"".join(words)]))
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for _ in range(2):
            token_ids = vocabulary.encode_chunks(texts, texts.offsets, np.ones(1, bool))
            assert np.array_equal(token_ids, expected)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 60 * len(words)


def test_stage_triggers_full_gc_to_free_executor_resources(spark):
    docs_df = spark.createDataFrame(
        [(1, "a b", "web")], "doc_id long, text string, source string"
    )
    collectors = (
        spark._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
    )
    (full_gc,) = (
        collector for collector in collectors if "MarkSweep" in collector.getName()
    )
    gc_count_before = full_gc.getCollectionCount()
    corpus_pipeline.mix_sources(spark, docs_df, "")
    assert full_gc.getCollectionCount() > gc_count_before
