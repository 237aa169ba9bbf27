"""Exact substring deduplication of a corpus using blockwise suffix sorting.

A *window* is the first ``min_length`` bytes of a suffix, and its *anchor* is its minimum-hash substring (winnowing;
Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors, so suffixes can be partitioned into blocks by
anchor and each block sorted independently. Adjacent windows usually share an anchor and are shuffled as one *piece* of
text. Pieces whose anchor occurs only once cannot have duplicates and are pruned before the shuffle.

Hashes are used only for partitioning. Duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, expr, lit

from tremorlake.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    iter_group_chunks,
    is_run_start,
    iter_row_chunks,
    find_runs,
    ragged_indices,
)
from tremorlake.llm.frames import (
    DOC_KEY_TYPE,
    join_findings,
    select_keyed_texts,
    merge_spans,
    materialize,
    materialize_and_count,
)
from tremorlake.llm.suffix_sort import SuffixSorter
from tremorlake.operators.skew import join_lookup, get_shuffle_partitions, probe_join

MAX_PIECES_PER_ANCHOR = 256
WINDOWS_PER_PIECE = 4096
BLOCK_BYTES = 2**20

_PLACE_BITS = 20
_WINDOWS_PER_TILE = 2**15


def remove_repeated_passages(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Remove duplicate passages and return ``(doc_id, n_bytes, removed, kept)`` for each row.

    A UTF-8 byte is removed if it lies in a ``min_length``-byte substring that also occurs at another position, even in
    the same document. All occurrences are removed. ``removed`` lists the ``(start, end)`` byte spans, and ``kept`` is
    the remaining text, as binary because a span may end mid-character.

    Null text is treated as empty, and text shorter than ``min_length`` is unchanged. Duplicate rows count as repeats,
    and ids may be null. Each text must fit in one task, although its pieces are sorted across many. Empty input
    returns no rows.
    """
    spans, n_spans = materialize_and_count(repeated_spans(docs, min_length), "removed")
    return _apply_removals(_with_spans(docs, n_spans, removed=spans))


def remove_passages_with_report(
    docs: DataFrame, min_length: int = 400, short_length: int = 200, min_words: int = 51
) -> DataFrame:
    """Like ``remove_repeated_passages``, but also report duplicates too short to remove in a ``leftover`` column.

    The segments between removed spans are suffix-sorted again, to a depth of ``short_length`` bytes. A leftover is a
    maximal span covered by their repeated substrings that has at least ``min_words`` words, split on ASCII whitespace.
    Its ``(start, end)`` are byte offsets into the input. Passages whose other copies were all removed are not reported.
    """
    spans, n_spans = materialize_and_count(repeated_spans(docs, min_length), "removed")
    starts = "array_prepend(removed.end, 0L)"
    ends = "array_append(removed.start, bigint(length(bytes)))"
    segment_sql = (
        "struct(start AS origin, substring(bytes, start + 1, end - start) AS bytes)"
    )
    segments = expr(
        f"inline(zip_with({starts}, {ends}, (start, end) -> {segment_sql}))"
    )
    remaining = _with_spans(docs, n_spans, removed=spans).select("doc", segments)
    short_spans, n_short = materialize_and_count(
        _find_passage_repeats(remaining, short_length, MAX_PIECES_PER_ANCHOR),
        "leftover",
    )

    passage_sql = (
        "decode(substring(bytes, run.start + 1, run.end - run.start), 'ISO-8859-1')"
    )
    leftover_col = expr(
        rf"filter(leftover, run -> regexp_count({passage_sql}, r'\S+') >= {min_words}) AS leftover"
    )
    return _apply_removals(
        _with_spans(docs, n_spans + n_short, removed=spans, leftover=short_spans),
        leftover_col,
    )


def _with_spans(docs: DataFrame, n_spans: int, **by_kind: DataFrame) -> DataFrame:
    """Return each row's ``doc`` and ``bytes``, with one sorted array column per kind of span."""
    spans = reduce(
        DataFrame.union,
        (df.withColumn("kind", lit(kind)) for kind, df in by_kind.items()),
    )
    aggs = (
        f"sort_array(collect_list(struct(start, end)) FILTER (WHERE kind = '{kind}')) AS {kind}"
        for kind in by_kind
    )
    texts = select_keyed_texts(docs).selectExpr("doc", "cast(text AS binary) AS bytes")
    annotated = join_findings(
        texts, texts["doc"], spans.groupBy("doc").agg(*map(expr, aggs)), n_spans, "left"
    )
    return annotated.withColumns({kind: coalesce(kind, array()) for kind in by_kind})


def _apply_removals(annotated: DataFrame, *extra_cols: Column) -> DataFrame:
    cleaned = arrow_udf(_remove_spans, "binary")(
        expr("if(size(removed) = 0, NULL, bytes)"), "removed"
    )
    n_bytes = expr("bigint(length(bytes)) AS n_bytes")
    return annotated.select(
        "doc.doc_id",
        n_bytes,
        "removed",
        coalesce(cleaned, "bytes").alias("kept"),
        *extra_cols,
    )


def repeated_spans(
    docs: DataFrame, min_length: int, max_pieces: int = MAX_PIECES_PER_ANCHOR
) -> DataFrame:
    """Return the maximal ``(doc, start, end)`` byte spans covered by repeated ``min_length``-byte substrings.

    A hot anchor (over ``max_pieces`` pieces, flagged ``crowded``) is salted across several blocks, so block size does
    not grow with the number of copies of a passage. Each of those blocks forwards one copy of each distinct window.
    These are repartitioned by longer anchors, and finally by the whole window, until no hot anchors remain.
    """
    texts = select_keyed_texts(docs).selectExpr(
        "doc", "0L AS origin", "cast(text AS binary) AS bytes"
    )
    return _find_passage_repeats(texts, min_length, max_pieces)


def _find_passage_repeats(
    passages: DataFrame, min_length: int, max_pieces: int
) -> DataFrame:
    """Find repeated spans in ``passages(doc, origin, bytes)``, where ``origin`` is the byte offset in the document."""
    if not 0 < min_length <= 2**_PLACE_BITS - _WINDOWS_PER_TILE or max_pieces < 2:
        raise ValueError(
            f"min_length {min_length} or max_pieces {max_pieces} is out of range."
        )
    passages = passages.filter(F.length("bytes") >= min_length)
    spans = []
    for anchor_length in chain(
        [-(-min_length // 3), min_length - min_length // 25], repeat(min_length)
    ):
        pieces = _find_candidate_pieces(passages, min_length, anchor_length, max_pieces)
        block_spans, _ = materialize_and_count(
            _sort_blocks(pieces, min_length), "sorted"
        )
        spans.append(block_spans.filter("bytes IS NULL"))
        passages = block_spans.filter("bytes IS NOT NULL").selectExpr(
            "doc", "start AS origin", "bytes"
        )
        if passages.isEmpty():
            return merge_spans(reduce(DataFrame.union, spans))


def _find_candidate_pieces(
    passages: DataFrame, min_length: int, anchor_length: int, max_pieces: int
) -> DataFrame:
    """Return the pieces whose anchor occurs more than once. Anchors are counted before any text is extracted."""

    def locate_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches, "bytes"):
            row, columns = _locate_pieces(
                *flatten_bytes(chunk["bytes"]), min_length, anchor_length
            )
            yield pa.record_batch(
                {
                    "doc": chunk["doc"].take(row),
                    "origin": chunk["origin"].take(row),
                    **columns,
                }
            )

    schema = f"doc {DOC_KEY_TYPE}, origin bigint, first bigint, length bigint, anchor bigint, n_places bigint"
    locations = materialize(passages.mapInArrow(locate_anchors, schema), "anchors")
    shared_anchors = (
        locations.groupBy("anchor")
        .agg(
            expr("sum(n_places) > 1 AS shared"),
            expr(f"ceil(count(*) / {max_pieces}) AS n_heaps"),
        )
        .filter("shared")
    )
    shared_anchors, n_shared = materialize_and_count(shared_anchors, "shared-anchors")
    salted_key = "xxhash64(anchor, pmod(xxhash64(doc, origin, first), n_heaps)) AS heap"
    candidates = (
        join_lookup(
            locations, shared_anchors, ["anchor"], "inner", n_lookup_rows=n_shared
        )
        .groupBy("doc", "origin")
        .agg(
            expr(
                f"collect_set(struct(first, length, {salted_key}, n_heaps > 1 AS crowded)) AS pieces"
            )
        )
    )
    schema = (
        f"doc {DOC_KEY_TYPE}, origin bigint, bytes binary, heap bigint, crowded boolean"
    )
    return probe_join(candidates, passages, ["doc", "origin"], "inner").mapInArrow(
        _extract_pieces, schema
    )


def _locate_pieces(
    data: bytes, offsets: np.ndarray, min_length: int, anchor_length: int
) -> tuple[np.ndarray, dict]:
    """Group each text's windows into runs that share an anchor. Return the runs' source row indices and columns."""
    tile_starts = range(0, len(data) - min_length + 1, _WINDOWS_PER_TILE)
    tile_anchors = [
        _choose_anchors(data, tile_start, min_length, anchor_length)
        for tile_start in tile_starts
    ]
    change_points, positions, anchors = map(np.concatenate, zip(*tile_anchors))

    stops = offsets[1:] - min_length + 1
    splits = np.union1d(change_points, np.concatenate([offsets[:-1], stops]))
    row = np.searchsorted(offsets, splits[:-1], "right") - 1
    within_text = splits[:-1] < stops[row]
    first = splits[:-1][within_text]
    n_windows = np.diff(splits)[within_text]
    row = row[within_text]
    anchor_idx = np.searchsorted(change_points, first, "right") - 1
    first -= offsets[row]

    # In periodic text the same anchor recurs every few bytes. Merge its windows to avoid many short pieces.
    is_start = is_run_start(row, anchors[anchor_idx], first // WINDOWS_PER_PIECE)
    piece_starts = np.flatnonzero(is_start)
    return row[piece_starts], {
        "first": first[piece_starts],
        "length": np.add.reduceat(n_windows, piece_starts) + min_length - 1,
        "anchor": anchors[anchor_idx[piece_starts]].view(np.int64),
        "n_places": np.add.reduceat(
            is_start | is_run_start(positions[anchor_idx]), piece_starts, dtype=np.int64
        ),
    }


def _choose_anchors(
    data: bytes, origin: int, min_length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the window offsets in one tile where the anchor changes, and each new anchor's position and hash."""
    tile = data[origin : origin + _WINDOWS_PER_TILE + min_length - 1]
    width = 8 if anchor_length >= 8 else 1
    hashes = np.ndarray(len(tile) - width + 1, f"<u{width}", tile, strides=1).astype(
        np.uint64
    )
    for step in _doubling_steps(width, anchor_length):
        mixed = hashes[:-step] * GOLDEN_GAMMA
        hashes = (mixed ^ (mixed >> 29)) + hashes[step:]
    minimizers = (hashes * GOLDEN_GAMMA >> _PLACE_BITS << _PLACE_BITS) | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(1, min_length - anchor_length + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    change_points = np.flatnonzero(is_run_start(minimizers))
    positions = (minimizers[change_points] % 2**_PLACE_BITS).astype(np.int64)
    return origin + change_points, origin + positions, hashes[positions]


def _doubling_steps(width: int, target: int) -> Iterator[int]:
    """Yield the offsets at which to combine neighbouring ranges to grow ``width`` to ``target`` by doubling."""
    while width < target:
        yield (step := min(width, target - width))
        width += step


def _extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_row_chunks(batches, "bytes"):
        data, offsets = flatten_bytes(chunk["bytes"])
        row, _ = ragged_indices(chunk["pieces"].value_lengths().to_numpy())
        first, length, key, is_hot = chunk["pieces"].flatten().flatten()
        payload = _slice_bytes(data, offsets[row] + first.to_numpy(), length.to_numpy())
        columns = [
            chunk["doc"].take(row),
            chunk["origin"].to_numpy()[row] + first.to_numpy(),
            payload,
            key,
            is_hot,
        ]
        yield pa.record_batch(
            columns, names=["doc", "origin", "bytes", "heap", "crowded"]
        )


def _sort_blocks(pieces: DataFrame, min_length: int) -> DataFrame:
    """Suffix-sort each block and return the spans of duplicate windows, plus the spans and ``bytes`` of hot-anchor
    windows forwarded to the next round. Pieces with the same salted key (``heap``) always share a block.
    """

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            spans
            for block in iter_group_chunks(batches, "heap", "bytes", BLOCK_BYTES)
            for spans in sort_block(block)
        )

    def sort_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = flatten_bytes(block["bytes"])
        piece_idx, positions = ragged_indices(np.diff(offsets) - min_length + 1)
        starts, (is_duplicate, is_first_copy) = offsets[
            piece_idx
        ] + positions, np.zeros((2, len(data)), bool)
        for suffixes, is_start in SuffixSorter(data, min_length).buckets(starts):
            is_duplicate[suffixes] = ~(is_start & np.roll(is_start, -1))
            is_first_copy[np.minimum.reduceat(suffixes, np.flatnonzero(is_start))] = (
                True
            )

        forwarded = (
            is_first_copy[starts]
            & block["crowded"].to_numpy(zero_copy_only=False)[piece_idx]
        )
        for mask in (is_duplicate[starts], forwarded):
            first, n_windows = find_runs(piece_idx, mask)
            first, length = first[mask[first]], n_windows[mask[first]] + min_length - 1
            start = block["origin"].to_numpy()[piece_idx[first]] + positions[first]
            payload = (
                _slice_bytes(data, starts[first], length)
                if mask is forwarded
                else pa.nulls(len(first), pa.binary())
            )
            columns = [
                block["doc"].take(piece_idx[first]),
                start,
                start + length,
                payload,
            ]
            yield pa.record_batch(columns, names=["doc", "start", "end", "bytes"])

    blocks = pieces.repartition(
        get_shuffle_partitions(pieces), "heap"
    ).sortWithinPartitions("heap")
    return blocks.mapInArrow(
        sort_partition, f"doc {DOC_KEY_TYPE}, start bigint, end bigint, bytes binary"
    )


def _slice_bytes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.array(
        [
            data[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ],
        pa.binary(),
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    cleaned = (
        strip_spans(text.as_py(), spans.as_py()) if text.is_valid else None
        for text, spans in zip(texts, removed)
    )
    return pa.array(cleaned, pa.binary(), size=len(texts))
