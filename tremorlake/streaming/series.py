"""Streaming job that maintains sliding windows over daily time series."""

from pyspark.sql import DataFrame

from tremorlake.forecasting.features import WINDOW_SIZE, pack_series, with_features
from tremorlake.sources.tables import SERIES_KEY_COLUMNS
from tremorlake.store import Store
from tremorlake.streaming.runner import run_foreach_batch


def maintain_windows(
    history: DataFrame,
    store: Store,
    interval: str | None = None,
    window_size: int = WINDOW_SIZE,
) -> None:
    """Maintain the latest ``window_size`` dates of each series, handling late and duplicate records."""
    windows_table = store.windows
    trim_exprs = [
        f"slice({name}, -least(size({name}), {window_size}), {window_size}) AS {name}"
        for name in ("dates", "vals")
    ]

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        affected_windows = windows_table.read().join(
            batch_df.select(*SERIES_KEY_COLUMNS).distinct(),
            SERIES_KEY_COLUMNS,
            "left_semi",
        )
        existing_df = affected_windows.selectExpr(
            *SERIES_KEY_COLUMNS, "inline(arrays_zip(dates, vals)) AS (fecha, val)"
        )
        windows_table.upsert(
            pack_series(existing_df.unionByName(batch_df)).selectExpr(
                *SERIES_KEY_COLUMNS, *trim_exprs
            )
        )

    run_foreach_batch(windows_table, history, process_batch, interval)


def read_full_windows(store: Store, window_size: int = WINDOW_SIZE) -> DataFrame:
    """Return the stored windows that have ``window_size`` values, each with its last date and features."""
    full_windows = store.windows.read().filter(f"size(vals) = {window_size}")
    return with_features(
        full_windows.selectExpr(
            *SERIES_KEY_COLUMNS, "element_at(dates, -1) AS fecha", "vals"
        ),
        window_size,
    )
