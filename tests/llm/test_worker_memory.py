"""Test that Python workers receive text in small batches and release freed memory to the OS."""

import re
from pathlib import Path

import pyarrow as pa
import pytest

from tremorlake.llm.arrays import iter_row_chunks, iter_text_chunks
from tremorlake.llm.frames import TEXT_BATCH_BYTES, materialize_in_small_batches

BATCH = pa.record_batch({"text": ["one", "two"]})


def get_rss_megabytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


@pytest.mark.parametrize(
    "cut",
    [lambda: iter_row_chunks([BATCH], "text"), lambda: iter_text_chunks(BATCH["text"])],
)
def test_freed_memory_is_released_when_chunk_iterator_is_exhausted(cut):
    chunks = cut()
    assert len(next(chunks)) == 2
    # Retain a few blocks to fragment the heap, so the allocator cannot trim it automatically.
    retained_blocks = [b"x" * 2**16 for _ in range(2048)][::64]
    rss_before = get_rss_megabytes()
    assert not list(chunks)
    assert len(retained_blocks) == 32 and rss_before - get_rss_megabytes() > 100


def test_python_workers_receive_long_texts_in_small_batches(spark):
    def measure_batch_sizes(batches):
        for chunk in iter_row_chunks(batches, "text", 2**30):
            yield pa.record_batch({"n_rows": [len(chunk)], "n_bytes": [chunk.nbytes]})

    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    texts_df = spark.range(0, 3000, 1, 1).selectExpr(
        "rpad(string(id), 10000, ' word') AS text"
    )
    batch_sizes = materialize_in_small_batches(
        texts_df.mapInArrow(measure_batch_sizes, "n_rows bigint, n_bytes bigint"),
        "sizes",
    ).collect()
    assert sum(batch.n_rows for batch in batch_sizes) == 3000
    assert max(batch.n_bytes for batch in batch_sizes) < TEXT_BATCH_BYTES + 20_000
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )
