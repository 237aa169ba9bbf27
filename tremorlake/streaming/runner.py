"""Helper for running a streaming query with a ``foreachBatch`` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tremorlake.sources.stored import StoredTable


def run_foreach_batch(
    table: StoredTable,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> None:
    """Start or resume ``stream_df``, calling ``process_batch`` with each micro-batch and its id.

    A batch may be replayed after a restart. The checkpoint lives in the target table's directory, so the two are kept
    and moved together, and each table supports only one stream. Without a trigger ``interval``, such as ``"1 minute"``,
    the query processes all available data and then stops.
    """

    def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        table.merge_small_commits()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_and_compact)
        .trigger(**trigger)
    )
    writer.start(checkpointLocation=f"{table.location}/_progress").awaitTermination()
