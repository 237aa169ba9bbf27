"""A positional inverted index with phrase and proximity search.

The index is partitioned by document. Each row is a *segment*: the terms and positions of a few megabytes of whole
documents. This spreads the postings of frequent terms evenly, and neither indexing nor searching needs a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tremorlake.llm.arrays import (
    sizes_to_offsets,
    pack_integers,
    iter_row_chunks,
    iter_bounded_slices,
    unpack_integers,
    ragged_indices,
)
from tremorlake.llm.frames import DOC_KEY_TYPE, select_keyed_texts
from tremorlake.llm.words import Words

SEGMENT_BYTES = 4 * 2**20
ITEM_BLOCK_BYTES = 2 * 2**20
_SEGMENTS_PER_BATCH = 16
_CANDIDATES_PER_BATCH = 2**20


def build_positional_index(
    docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build the index, with one ``(docs, n_words, terms, postings)`` row per segment.

    Word positions are relative to the segment. A posting is encoded as the term id times the segment's word count,
    plus the position. Postings are sorted, delta-encoded and compressed.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches, "text", segment_bytes):
            words = Words.of(chunk["text"])
            postings = np.sort(
                words.ids.astype(np.int64) * len(words.ids) + np.arange(len(words.ids))
            )
            list_values = {
                "docs": chunk["doc"],
                "n_words": pa.array(words.counts),
                "terms": words.terms,
            }
            columns = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_values.items()
            }
            yield pa.record_batch(
                {**columns, "postings": [pack_integers(np.diff(postings, prepend=0))]}
            )

    schema = f"docs array<{DOC_KEY_TYPE}>, n_words array<bigint>, terms array<binary>, postings binary"
    return select_keyed_texts(docs).mapInArrow(build_segments, schema)


def search_phrases(
    index: DataFrame,
    items: pa.Table,
    window_words: int,
    slop: int,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc, item_id, start, end, exact)`` for every match of a window from ``items(item_id, text)``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A match starts at
    any occurrence of its first word where the rest follow in order, with at most ``slop`` intervening words in total;
    with none, the match is exact. Positions are word offsets within the document, and ends are exclusive.

    Each task decodes a few segments at a time, each only once, and searches for the items in blocks of ``block_bytes``.
    """
    broadcast_items = index.sparkSession.sparkContext.broadcast(items)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = list(
            iter_row_chunks(
                broadcast_items.value.combine_chunks().to_batches(), "text", block_bytes
            )
        )
        get_windows = lru_cache(1)(
            lambda block_idx: _Windows.of(blocks[block_idx]["text"], window_words)
        )
        segments = (
            _Segment.of(*row) for batch in batches for row in zip(*batch.columns)
        )
        while segment_batch := list(
            islice(segments, min(len(blocks), _SEGMENTS_PER_BATCH))
        ):
            for block_idx, segment in product(range(len(blocks)), segment_batch):
                yield from segment.search(
                    get_windows(block_idx), blocks[block_idx]["item_id"], slop
                )

    schema = (
        f"doc {DOC_KEY_TYPE}, item_id string, start bigint, end bigint, exact boolean"
    )
    return index.select("docs", "n_words", "terms", "postings").mapInArrow(
        search_partition, schema
    )


@dataclass(frozen=True)
class _Windows:
    """The distinct windows of each item, as rows of indices into ``terms``. Short windows are padded with -1."""

    terms: pa.Array
    item: np.ndarray
    words: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window_words: int) -> "_Windows":
        words = Words.of(texts)
        item_idx, start = ragged_indices(
            np.maximum(words.counts - window_words + 1, words.counts > 0)
        )
        positions = start[:, None] + np.arange(window_words)
        term_ids = words.ids.take(words.bounds[item_idx, None] + positions, mode="clip")
        rows = np.unique(
            np.column_stack(
                [
                    item_idx,
                    np.where(positions < words.counts[item_idx, None], term_ids, -1),
                ]
            ),
            axis=0,
        )
        return cls(words.terms, rows[:, 0], rows[:, 1:], (rows[:, 1:] >= 0).sum(axis=1))

    def in_terms(self, segment_terms: pa.Array) -> np.ndarray:
        """Map the windows to a segment's term ids. Terms missing from the segment get an id with no postings."""
        query_term_ids = pc.index_in(segment_terms, self.terms).fill_null(-1).to_numpy()
        segment_term_ids = np.full(len(self.terms) + 1, len(segment_terms))
        segment_term_ids[query_term_ids[query_term_ids >= 0]] = np.flatnonzero(
            query_term_ids >= 0
        )
        return segment_term_ids[self.words]


@dataclass(frozen=True)
class _Segment:
    docs: pa.Array
    doc_bounds: np.ndarray
    terms: pa.Array
    postings: np.ndarray

    @classmethod
    def of(
        cls, docs: pa.Scalar, n_words: pa.Scalar, terms: pa.Scalar, postings: pa.Scalar
    ) -> "_Segment":
        decoded_postings = np.cumsum(unpack_integers(postings.as_py()))
        return cls(
            docs.values,
            sizes_to_offsets(n_words.values.to_numpy()),
            terms.values,
            decoded_postings,
        )

    def search(
        self, windows: _Windows, item_ids: pa.Array, slop: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``search_phrases`` results for this segment and one block of items."""
        for window_idx, start, end in self.matches(
            windows.in_terms(self.terms), windows.lengths, slop
        ):
            doc_idx = np.searchsorted(self.doc_bounds, start, "right") - 1
            yield pa.record_batch(
                {
                    "doc": self.docs.take(doc_idx),
                    "item_id": item_ids.take(windows.item[window_idx]),
                    "start": start - self.doc_bounds[doc_idx],
                    "end": end - self.doc_bounds[doc_idx],
                    "exact": end - start == windows.lengths[window_idx],
                }
            )

    def next_position(
        self, term_id: np.ndarray, min_position: np.ndarray
    ) -> np.ndarray:
        """Return a term's first position at or after ``min_position``, or a position past the segment if none exists."""
        base = term_id * len(self.postings)
        posting_idx = np.searchsorted(self.postings, base + min_position)
        return np.where(
            posting_idx < len(self.postings),
            self.postings.take(posting_idx, mode="clip") - base,
            len(self.postings),
        )

    def matches(
        self, windows: np.ndarray, lengths: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the window index, start and end of all matches, checking candidates in bounded batches."""
        n_words = len(self.postings)
        posting_offsets = np.searchsorted(
            self.postings, np.arange(windows.max(initial=0) + 2) * n_words
        )
        term_freqs = np.where(
            np.arange(windows.shape[1]) < lengths[:, None],
            np.diff(posting_offsets)[windows],
            n_words + 1,
        )
        candidate_windows = np.flatnonzero(term_freqs.min(axis=1) > 0)
        for batch_slice in iter_bounded_slices(
            term_freqs[candidate_windows].min(axis=1) * (slop + 1),
            _CANDIDATES_PER_BATCH,
        ):
            batch_windows = candidate_windows[batch_slice]
            term_ids = windows[batch_windows]
            offsets_by_freq = np.argsort(term_freqs[batch_windows], axis=1)
            window_idx, occurrence_idx = ragged_indices(
                term_freqs[batch_windows].min(axis=1)
            )
            offset = offsets_by_freq[window_idx, 0]
            position = (
                self.postings[
                    posting_offsets[term_ids[window_idx, offset]] + occurrence_idx
                ]
                % n_words
            )
            starts = np.maximum((position - offset)[:, None] - np.arange(slop + 1), 0)
            window_idx, start = np.divmod(
                np.unique(window_idx[:, None] * n_words + starts), n_words
            )
            for rank in range(1, windows.shape[1]):
                offset = offsets_by_freq[window_idx, rank]
                next_pos = self.next_position(
                    term_ids[window_idx, offset], start + offset
                )
                is_candidate = (next_pos <= start + offset + slop) | (
                    rank >= lengths[batch_windows[window_idx]]
                )
                window_idx = window_idx[is_candidate]
                start = start[is_candidate]
            yield self._in_order(
                windows, lengths, batch_windows[window_idx], start, slop
            )

    def _in_order(
        self,
        windows: np.ndarray,
        lengths: np.ndarray,
        window_idx: np.ndarray,
        start: np.ndarray,
        slop: int,
    ):
        """Keep candidates whose words occur in order, within ``slop`` and in one document, and compute their ends."""
        end, length = start + 1, lengths[window_idx]
        for offset in range(1, windows.shape[1]):
            end = np.where(
                offset < length,
                self.next_position(windows[window_idx, offset], end) + 1,
                end,
            )
        doc_end = self.doc_bounds[np.searchsorted(self.doc_bounds, start, "right")]
        first_term_matches = self.next_position(windows[window_idx, 0], start) == start
        is_match = first_term_matches & (
            end <= np.minimum(start + length + slop, doc_end)
        )
        return window_idx[is_match], start[is_match], end[is_match]
