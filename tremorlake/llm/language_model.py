"""Score documents with Stupid Backoff (Brants et al., 2007), using a distributed join instead of an in-memory model.

1. Explode each block of documents into n-grams and pre-aggregate their counts within the block.
2. Shuffle the partial counts by hash. Each hash partition sums them into its shard of the count table and joins that
   shard to the n-grams of every block.
3. Shuffle the joined counts back to their blocks, score each word with backoff, and sum the scores per document.

Pre-aggregation limits a frequent n-gram to one entry per block, which avoids partition skew. All entries sent from one
block to one partition are packed into a single compressed row, which is much smaller than one row per entry.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from tremorlake.llm.arrays import (
    mix64,
    pack_integers,
    find_runs,
    unpack_integers,
    ragged_indices,
)
from tremorlake.llm.frames import materialize, text_or_empty
from tremorlake.llm.words import Words
from tremorlake.operators.skew import get_shuffle_partitions

BLOCK_BYTES = 2 * 2**20
ENTRIES_PER_PARTITION = 2 * 2**20
# Hash bits that identify an n-gram, in addition to those that select its partition. Partition size is bounded, so about
# one n-gram in a million collides with another and shares its count, regardless of corpus size.
FINGERPRINT_BITS = 40

_BYTES_PER_WORD = 5
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_backoffs bigint, n_unknown bigint, log10_score double"


def stupid_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_backoffs, n_unknown, log10_score, perplexity)`` for each row of ``docs``.

    A word's score is ``count(context, word) / count(context)`` for the longest context it was observed with (up to
    ``order - 1`` preceding words in its document), multiplied by ``backoff`` for each context word dropped. The unigram
    fallback is ``(count(word) + 1) / (total words + 1)``, so out-of-vocabulary words get a large but finite penalty.

    Counts come from all of ``corpus``. If it is omitted, scoring is leave-one-out: each row uses the counts from all
    *other* rows of ``docs``, so its own n-grams cannot inflate its score. Duplicate rows count as other rows. Null or
    wordless texts get a score of 0 and a null perplexity. IDs are passed through and may be null. Each text is scored
    by a single task, however long it is. Empty input returns no rows.
    """
    blocks, n_bytes = _assign_blocks(docs)
    training_blocks, n_training_bytes = (
        (None, 0) if corpus is None else _assign_blocks(corpus)
    )
    n_entries = order * (n_bytes + n_training_bytes) / _BYTES_PER_WORD
    model = _BackoffModel(
        order,
        backoff,
        max(math.ceil(n_entries / ENTRIES_PER_PARTITION), get_shuffle_partitions(docs)),
        corpus is None,
    )

    def explode_ngrams(df: DataFrame, counted: bool, scored: bool) -> DataFrame:
        schema = "block bigint, partition bigint, keys binary, counts binary"
        ngrams = df.groupBy("block").applyInArrow(
            lambda block: model.explode(block), schema
        )
        return ngrams.withColumns({"counted": lit(counted), "scored": lit(scored)})

    ngrams = explode_ngrams(blocks, counted=training_blocks is None, scored=True)
    if training_blocks is not None:
        ngrams = ngrams.unionByName(
            explode_ngrams(training_blocks, counted=True, scored=False)
        )
    joined_counts = ngrams.groupBy("partition").applyInArrow(
        _count_and_join, "block bigint, partition bigint, counts binary"
    )
    cogrouped = blocks.groupBy("block").cogroup(
        joined_counts.repartition(get_shuffle_partitions(docs), "block").groupBy(
            "block"
        )
    )
    scores = cogrouped.applyInArrow(
        lambda block, counts: model.score(block, counts), _SCORES_SCHEMA
    )
    return scores.withColumn(
        "perplexity", expr("pow(10, -try_divide(log10_score, n_words))")
    )


def _assign_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """Hash-partition documents into blocks and return them with their total size in bytes.

    Assignment depends only on row values, so a recomputed block has the same n-grams. This puts duplicate rows in the
    same block. If they would overflow it, the rows are first salted with a unique ID and materialized.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty(docs).alias("text"))
    sizes = texts.selectExpr("xxhash64(*) AS row", "octet_length(text) + 8 AS size")
    sizes_by_hash = sizes.groupBy("row").agg(
        F.sum("size").alias("total"), F.max("size").alias("size")
    )
    n_bytes, max_duplicate_bytes = sizes_by_hash.selectExpr(
        "coalesce(sum(total), 0)", "coalesce(max(total - size), 0)"
    ).first()
    if max_duplicate_bytes > BLOCK_BYTES:
        texts = materialize(
            texts.withColumn("copy", monotonically_increasing_id()), "numbered"
        )
    n_blocks = max(math.ceil(n_bytes / BLOCK_BYTES), get_shuffle_partitions(docs))
    blocks = texts.selectExpr(
        "doc_id", "text", f"pmod(xxhash64(*), {n_blocks}) AS block"
    )
    return blocks.repartition(get_shuffle_partitions(docs), "block"), n_bytes


def _count_and_join(ngrams: pa.Table) -> pa.Table:
    """Build one partition of the count table and look up every block's n-grams in it."""
    keys = [np.cumsum(unpack_integers(deltas)) for deltas in ngrams["keys"].to_pylist()]
    sizes = [len(block_keys) for block_keys in keys]
    counts = np.concatenate(
        [unpack_integers(packed) for packed in ngrams["counts"].to_pylist()]
    )
    _, key_idx = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(
        key_idx, counts * np.repeat(ngrams["counted"].to_numpy(), sizes)
    )
    packed_totals = [
        pack_integers(totals[indices])
        for indices in np.split(key_idx, np.cumsum(sizes)[:-1])
    ]
    return (
        ngrams.select(["block", "partition"])
        .append_column("counts", pa.array(packed_totals))
        .filter(ngrams["scored"])
    )


@dataclass(frozen=True)
class _BackoffModel:
    order: int
    backoff: float
    n_partitions: int
    leave_own_out: bool

    @property
    def _key_bits(self) -> int:
        return min(FINGERPRINT_BITS + self.n_partitions.bit_length(), 62)

    def _keys(self, words: Words) -> np.ndarray:
        """Hash n-grams: ``keys[n, i]`` covers the ``n + 1`` words ending at word ``i``, or is 0 if too few precede it."""
        _, positions = ragged_indices(words.counts)
        keys = np.zeros((self.order, len(positions)), np.int64)
        hashes = word_hashes = words.hashes()
        for context_len in range(self.order):
            keys[context_len] = np.maximum(hashes >> (64 - self._key_bits), 1) * (
                positions >= context_len
            )
            hashes = mix64(np.roll(hashes, 1)) + word_hashes
        return keys

    def explode(self, block: pa.Table) -> pa.Table:
        """Return a block's distinct n-grams and their counts, one row per partition. Key 0 holds the total word count."""
        words = Words.caseless(block["text"].combine_chunks())
        keys, counts = np.unique(np.append(self._keys(words), 0), return_counts=True)
        counts[0] = len(words.ids)
        partition_ids = keys // -(-(2**self._key_bits) // self.n_partitions)
        starts, _ = find_runs(partition_ids)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(starts)),
                "partition": partition_ids[starts],
                "keys": [
                    pack_integers(np.diff(part, prepend=0))
                    for part in np.split(keys, starts[1:])
                ],
                "counts": [
                    pack_integers(part) for part in np.split(counts, starts[1:])
                ],
            }
        )

    def score(self, block: pa.Table, joined_counts: pa.Table) -> pa.Table:
        """Score a block's documents, given its global n-gram counts in the order emitted by ``explode``."""
        words = Words.caseless(block["text"].combine_chunks())
        doc_idx, positions = ragged_indices(words.counts)
        totals = np.concatenate(
            [
                unpack_integers(part)
                for part in joined_counts.sort_by("partition")["counts"].to_pylist()
            ]
        )
        key_idx = np.unique(np.append(self._keys(words), 0), return_inverse=True)[1][
            :-1
        ].reshape(self.order, len(doc_idx))
        counts, total_words = totals[key_idx], totals[0]
        if self.leave_own_out:
            total_words = total_words - words.counts[doc_idx]
            for context_len in range(self.order):
                _, inverse, in_doc_counts = np.unique(
                    doc_idx * len(totals) + key_idx[context_len],
                    return_inverse=True,
                    return_counts=True,
                )
                counts[context_len] -= in_doc_counts[inverse]

        rel_freq = (counts[0] + 1) / (total_words + 1)
        matched_len = np.zeros(len(doc_idx), np.int64)
        for context_len in range(1, self.order):
            context_counts = np.roll(counts[context_len - 1], 1)
            seen = (
                (positions >= context_len)
                & (counts[context_len] > 0)
                & (context_counts > 0)
            )
            rel_freq[seen], matched_len[seen] = (
                counts[context_len][seen] / context_counts[seen],
                context_len,
            )
        n_backoffs = np.minimum(positions, self.order - 1) - matched_len

        def sum_by_doc(values: np.ndarray, dtype: type) -> np.ndarray:
            return np.bincount(doc_idx, values, len(block)).astype(dtype)

        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "n_backoffs": sum_by_doc(n_backoffs, np.int64),
                "n_unknown": sum_by_doc(counts[0] == 0, np.int64),
                "log10_score": sum_by_doc(
                    np.log10(rel_freq) + n_backoffs * math.log10(self.backoff),
                    np.float64,
                ),
            }
        )
