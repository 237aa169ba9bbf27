"""Pack token ids into training sequences that each follow the target source mixture.

Each source is a token queue, scheduled by deficit round-robin (Shreedhar and Varghese, 1996): in each round a queue
is credited its share of one window, emits the whole tokens that its credit covers, and carries the remainder over to
the next round. The credit before any round can be computed from the round number, so each partition starts from
exactly the deficits that a sequential pass over all queues would produce, without shuffling any token ids.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    expr,
    grouping_id,
    lit,
)

from tremorlake.llm.arrays import (
    to_binary_column,
    sizes_to_offsets,
    flatten_bytes,
    is_run_start,
    iter_row_chunks,
    ragged_indices,
)
from tremorlake.llm.frames import materialize_and_count, materialize_in_small_batches
from tremorlake.llm.tokenizing import ID_BYTES, Encoder, read_vocabulary
from tremorlake.operators.ordering import Ranges
from tremorlake.operators.skew import broadcast_if_small
from tremorlake.sources.tables import create_local_table

# Fixed-point credit units per token. Integer arithmetic ensures that every task computes the same deficits.
_TOKEN = 2**24
_CHUNK_BYTES = 6 * 2**20


def pack_documents(
    docs: DataFrame,
    sequence_length: int = 2048,
    mixture: Mapping[str | None, float] | None = None,
    vocabulary_path: str | None = None,
    eos_id: int = 1,
    window: int = 1,
) -> DataFrame:
    """Pack documents into pieces ``(doc_id, source, start, length, ids, doc_tokens, sequence_id, offset)``.

    Each document is encoded as its token ids followed by ``eos_id``; a piece's ``ids`` are little-endian unsigned
    32-bit integers. Every token belongs to exactly one piece, and all sequences but the last are full.

    ``mixture`` maps sources to their target share of each sequence. Unlisted sources split the remainder by token
    count, so by default every sequence follows the corpus distribution. An exhausted queue's share is redistributed
    to the others. The ``sequence_length`` largest unlisted sources get dedicated queues. Any others are due less than
    one token per sequence, so they share one overflow queue, interleaved by whole documents.

    With a ``window`` of several sequences, such as a training batch, the shares hold per window instead. Each queue's
    turns are proportionally longer, so fewer documents are split.

    A null text is treated as empty and yields only ``eos_id``. Null is a regular source, and is used for all rows if
    the column is missing. Document ids may be null. Duplicate rows are packed once per occurrence. Even a very long
    text is tokenized in a single task, and an empty table yields no pieces.
    """
    if window < 1:
        raise ValueError("A window holds at least one sequence.")
    tokenized = materialize_in_small_batches(
        _tokenize_documents(docs, read_vocabulary(vocabulary_path), eos_id), "tokens"
    )
    queued_docs, lengths, shares = _assign_queues(
        tokenized.drop("ids"), mixture or {}, sequence_length
    )
    schedule = RoundRobin.of(lengths, shares, window * sequence_length)

    # Order the documents in each queue by hash to break up runs of related ids.
    queued_docs = queued_docs.selectExpr(
        "row", "queue", "doc_tokens", "xxhash64(doc_id, doc_tokens) AS ticket"
    )
    running_totals = Ranges.of(
        queued_docs, ["ticket", "row"], "doc_tokens", ["queue"]
    ).running_total("through")
    queue_offsets, n_docs = materialize_and_count(
        running_totals.selectExpr("row", "queue", "through - doc_tokens AS ahead"),
        "queues",
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_pieces(chunk, schedule, sequence_length)
            for chunk in iter_row_chunks(batches, "ids", _CHUNK_BYTES)
        )

    return tokenized.join(broadcast_if_small(queue_offsets, n_docs), "row").mapInArrow(
        split_batches,
        "doc_id bigint, source string, start bigint, length bigint, ids binary, doc_tokens bigint, "
        "sequence_id bigint, offset bigint",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``(sequence_id, n_tokens, piece_offsets, ids)`` per sequence, padded unless its length is a power of two."""

    def unpack_ids(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed)
        return pa.ListArray.from_arrays(offsets // ID_BYTES, np.frombuffer(data, "<i4"))

    ids = arrow_udf(unpack_ids, "array<int>")(
        expr("aggregate(pieces.ids, X'', (all, ids) -> concat(all, ids))")
    )
    padding = expr(
        f"array_repeat({pad_id}, int(if(bit_count(n_tokens) = 1, 0, {sequence_length} - n_tokens)))"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            expr("sort_array(collect_list(struct(offset, ids))) AS pieces"),
        )
        .withColumns(
            {"piece_offsets": col("pieces.offset"), "ids": concat(ids, padding)}
        )
        .drop("pieces")
    )


@dataclass(frozen=True)
class RoundRobin:
    """A deficit round-robin schedule. Quanta are constant within a *phase*, which ends when a queue is exhausted."""

    lengths: np.ndarray
    first_round: np.ndarray
    quanta: np.ndarray
    sent_before: np.ndarray
    deficits: np.ndarray

    @classmethod
    def of(
        cls, lengths: Sequence[int], shares: Sequence[float], tokens_per_round: int
    ) -> "RoundRobin":
        """Build a schedule from queue lengths and shares. Zero-share queues wait until all others are exhausted."""
        credits, round_number, phases = [0] * len(lengths), 0, []
        while any(
            backlogs := [
                max(length * _TOKEN - credit, 0)
                for length, credit in zip(lengths, credits)
            ]
        ):
            weights = [
                share * bool(backlog) for share, backlog in zip(shares, backlogs)
            ]
            weights = weights if any(weights) else backlogs
            quanta = [
                int(np.ceil(weight / sum(weights) * tokens_per_round * _TOKEN))
                for weight in weights
            ]
            sent, deficits = zip(*(divmod(credit, _TOKEN) for credit in credits))
            phases.append([[round_number] * len(lengths), quanta, sent, deficits])
            n_rounds = min(
                -(-backlog // quantum)
                for backlog, quantum in zip(backlogs, quanta)
                if quantum
            )
            credits = [
                credit + n_rounds * quantum for credit, quantum in zip(credits, quanta)
            ]
            round_number += n_rounds
        rounds, *state = (
            np.array(phases, np.int64)
            .reshape(len(phases), 4, len(lengths))
            .transpose(1, 0, 2)
        )
        return cls(np.array(lengths, np.int64), rounds[:, 0], *state)

    def sent(self, round_number: np.ndarray, queue: np.ndarray | int) -> np.ndarray:
        """Return the number of tokens that a queue has emitted before the given round."""
        phase = np.searchsorted(self.first_round, round_number, "right") - 1
        n_rounds = round_number - self.first_round[phase]
        quantum = self.quanta[phase, queue]
        carry = (self.deficits[phase, queue] + n_rounds * (quantum % _TOKEN)) // _TOKEN
        sent = self.sent_before[phase, queue] + n_rounds * (quantum // _TOKEN) + carry
        return np.minimum(sent, self.lengths[queue])

    def round_of(self, token_idx: np.ndarray, queue: np.ndarray) -> np.ndarray:
        """Binary search for the round in which a queue emits the token at ``token_idx``."""
        round_number = np.zeros_like(token_idx)
        last_phase_rounds = (
            self.lengths // np.maximum(self.quanta[-1] / _TOKEN, 1 / _TOKEN)
        )[self.quanta[-1] > 0].max()
        for bit in reversed(
            range(int(self.first_round[-1] + last_phase_rounds + 1).bit_length())
        ):
            round_number += (
                self.sent(round_number + 2**bit, queue) <= token_idx
            ) * 2**bit
        return round_number

    def turn_start(self, round_number: np.ndarray, queue: np.ndarray) -> np.ndarray:
        """Return the global token offset at which a queue's turn starts in the given round."""
        return sum(
            self.sent(round_number + (other < queue), other)
            for other in range(len(self.lengths))
        )


def _tokenize_documents(docs: DataFrame, vocabulary: str, eos_id: int) -> DataFrame:
    # Workers keep their copy of a broadcast value between tasks, so storing the encoder there preserves its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"vocabulary": vocabulary}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_state.value["encoder"] = broadcast_state.value.get(
            "encoder"
        ) or Encoder(broadcast_state.value["vocabulary"])
        for chunk in iter_row_chunks(batches, "text", _CHUNK_BYTES):
            ids = pc.binary_join_element_wise(
                encoder.encode(chunk["text"]), eos_id.to_bytes(ID_BYTES, "little"), b""
            )
            yield chunk.drop_columns("text").append_column("ids", ids)

    source = col("source") if "source" in docs.columns else lit(None)
    texts = docs.select(
        col("doc_id").cast("bigint"), source.cast("string").alias("source"), "text"
    )
    return texts.mapInArrow(
        tokenize, "doc_id bigint, source string, ids binary"
    ).selectExpr(
        "*",
        f"length(ids) DIV {ID_BYTES} AS doc_tokens",
        "monotonically_increasing_id() AS row",
    )


def _assign_queues(
    docs: DataFrame, mixture: Mapping[str | None, float], n_unlisted_queues: int
) -> tuple[DataFrame, list[int], list[float]]:
    """Return ``docs`` with a ``queue`` column, plus each queue's token count and share. The overflow queue is last."""
    if any(share < 0 for share in mixture.values()):
        raise ValueError("A source's share cannot be negative.")
    in_mixture = col("source").isin(
        [source for source in mixture if source is not None]
    )
    source_totals = docs.rollup("source").agg(
        grouping_id().alias("is_total"), F.sum("doc_tokens").alias("n_tokens")
    )
    ranked = source_totals.orderBy(
        desc("is_total"),
        coalesce(in_mixture, lit(None in mixture)).desc(),
        desc("n_tokens"),
        "source",
    ).take(1 + len(mixture) + n_unlisted_queues)
    tokens_by_source = {row.source: row.n_tokens for row in ranked[1:]}
    lengths = [
        *tokens_by_source.values(),
        sum(row.n_tokens for row in ranked[:1]) - sum(tokens_by_source.values()),
    ]

    targets = [*(mixture.get(source) for source in tokens_by_source), None]
    remaining_share = max(1 - sum(target or 0 for target in targets), 0)
    unlisted_tokens = max(
        sum(length for length, target in zip(lengths, targets) if target is None), 1
    )
    shares = [
        remaining_share * length / unlisted_tokens if target is None else target
        for length, target in zip(lengths, targets)
    ]

    queue_lookup = create_local_table(
        docs.sparkSession,
        list(zip(tokens_by_source, range(len(tokens_by_source)))),
        "own_source string, queue int",
    )
    queued_docs = docs.join(
        broadcast(queue_lookup), expr("source <=> own_source"), "left"
    ).fillna(len(tokens_by_source), ["queue"])
    return queued_docs, lengths, shares


def _split_into_pieces(
    docs: pa.RecordBatch, schedule: RoundRobin, sequence_length: int
) -> pa.RecordBatch:
    queue, queue_offset, n_tokens = (
        docs[name].to_numpy() for name in ("queue", "ahead", "doc_tokens")
    )
    first_round, last_round = schedule.round_of(
        np.stack([queue_offset, queue_offset + n_tokens - 1]), queue
    )
    doc_idx, turn_idx = ragged_indices(last_round - first_round + 1)
    round_number = first_round[doc_idx] + turn_idx
    local_start, local_end = (
        schedule.sent(round_number + step, queue[doc_idx]) - queue_offset[doc_idx]
        for step in (0, 1)
    )
    shift = schedule.turn_start(round_number, queue[doc_idx]) - local_start
    global_start = shift + np.maximum(local_start, 0)
    global_end = shift + np.minimum(local_end, n_tokens[doc_idx])

    # A turn may be empty or cross a sequence boundary.
    turn_idx, step = ragged_indices(
        ((global_end - 1) // sequence_length - global_start // sequence_length + 1)
        * (global_end > global_start)
    )
    sequence_id = global_start[turn_idx] // sequence_length + step
    is_piece_start = is_run_start(doc_idx[turn_idx], shift[turn_idx], sequence_id)
    turn_idx = turn_idx[is_piece_start]
    sequence_id = sequence_id[is_piece_start]
    position = np.maximum(global_start[turn_idx], sequence_id * sequence_length)
    doc_idx, start = doc_idx[turn_idx], position - shift[turn_idx]
    piece_offsets = np.append(
        sizes_to_offsets(n_tokens)[doc_idx] + start, n_tokens.sum()
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "start": start,
            "length": np.diff(piece_offsets),
            "ids": to_binary_column(
                flatten_bytes(docs["ids"])[0], piece_offsets * ID_BYTES
            ),
            "doc_tokens": n_tokens[doc_idx],
            "sequence_id": sequence_id,
            "offset": position - sequence_id * sequence_length,
        }
    )
