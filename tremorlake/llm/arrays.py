"""NumPy and Arrow helpers used inside Spark tasks."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, for a ragged array with the given row sizes."""
    row_idx = np.repeat(np.arange(len(sizes)), sizes)
    return row_idx, np.arange(len(row_idx)) - sizes_to_offsets(sizes)[row_idx]


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal keys."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(is_run_start(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def iter_bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused and would otherwise retain memory from earlier jobs."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, min_text_bytes: int = 0
) -> Iterator[pa.Array]:
    """Split a column into chunks of whole texts, so that working memory does not depend on Spark's batch size.

    Each text counts as at least ``min_text_bytes`` towards the limit. Freed memory is released after the last chunk.
    """
    yield from (
        texts[rows]
        for rows in iter_bounded_slices(
            np.maximum(byte_lengths(texts), min_text_bytes), max_bytes
        )
    )
    release_memory()


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into row chunks by the byte size of ``column``. Freed memory is released before and after."""
    release_memory()
    yield from (
        batch[rows]
        for batch in batches
        for rows in iter_bounded_slices(byte_lengths(batch[column]), max_bytes)
    )
    release_memory()


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], key: str, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches like ``iter_row_chunks``, keeping each key's rows together. Input must be sorted by ``key``."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        starts, sizes = find_runs(batch[key].to_numpy())
        offsets, group_bytes = sizes_to_offsets(sizes), np.add.reduceat(
            byte_lengths(batch[column]), starts
        )
        *chunks, pending = (
            batch[offsets[groups.start] : offsets[groups.stop]]
            for groups in iter_bounded_slices(group_bytes, max_bytes)
        )
        yield from chunks
    if pending is not None:
        yield pending


def rebatch_to_tables(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``n_rows`` rows. The last table may be shorter."""
    pending = []
    for batch in batches:
        remaining = pa.Table.from_batches([*pending, batch])
        while len(remaining) >= n_rows:
            yield remaining[:n_rows]
            remaining = remaining[n_rows:]
        pending = remaining.to_batches()
    if sum(map(len, pending)):
        yield pa.Table.from_batches(pending)


def to_padded_matrix(vectors: pa.Array, width: int, dtype: type) -> np.ndarray:
    """Convert a list column without nulls to a zero-padded matrix with one row per list."""
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_column(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from concatenated bytes and value offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers with byte shuffling and zstd, dropping unused high-order byte planes."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return (
        len(values).to_bytes(4)
        + width.to_bytes(1)
        + pa.compress(planes, "zstd", asbytes=True)
    )


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decompress integers encoded by ``pack_integers``."""
    count = int.from_bytes(packed[:4])
    width = packed[4]
    planes = np.frombuffer(pa.decompress(packed[5:], count * width, "zstd"), np.uint8)
    values = np.zeros((count, 8), np.uint8)
    values[:, :width] = planes.reshape(width, count).T
    return values.view("<i8").ravel()
