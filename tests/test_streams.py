"""Tests that every stream matches its batch result regardless of input order, batching, restarts and replays."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, get_data_dir
from tremorlake.plans import streams, streams_sql
from tremorlake.sources import stored
from tremorlake.sources.tables import SCHEMAS

STREAMED_TABLES = {
    "ingest_feed_stream": "feed_polls",
    "stream_daily_panel": "earthquakes",
    "stream_nearest_events": "earthquakes",
    "stream_latest_windows": "daily_history",
    "stream_address_changes": "address_changes",
    "stream_alert_requests": "app_requests",
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_with_out_of_order_input_and_crash_after_commit(
    spark, tmp_path, monkeypatch, name
):
    source_dir = Path(get_data_dir("sf0.01"))
    streamed_table = STREAMED_TABLES[name]
    for table in SCHEMAS.keys() - {streamed_table}:
        (tmp_path / f"{table}.parquet").symlink_to(source_dir / f"{table}.parquet")
    (tmp_path / f"{streamed_table}.parquet").mkdir()
    rows = pq.read_table(source_dir / f"{streamed_table}.parquet")
    batches = np.array_split(np.random.default_rng(0).permutation(len(rows)), 3)

    def write_batch(batch_id: int) -> None:
        pq.write_table(
            rows.take(batches[batch_id]),
            tmp_path / f"{streamed_table}.parquet" / f"{batch_id}.parquet",
        )

    def run_stream():
        return getattr(streams, name)(spark, str(tmp_path), str(tmp_path / "store"))

    def commit_then_crash(*args, commit=stored.commit):
        commit(*args)
        raise OSError("stopped before the stream could save its progress")

    write_batch(0)
    run_stream()
    write_batch(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(stored, "commit", commit_then_crash)
        run_stream()
    write_batch(2)
    assert_matches_sql(
        run_stream(), getattr(streams_sql, name.upper()), str(source_dir)
    )
