"""Test encoding against the tokenizer, scheduling against a sequential simulation, and packing with a round trip."""

import os
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents_df,
    normalize_rows,
    generate_text,
    with_edge_case_rows,
)
from tremorlake.llm.packing import RoundRobin, assemble_sequences, pack_documents
from tremorlake.llm.tokenizing import Encoder, read_vocabulary

FRAGMENTS = "a Z 1 . , * - ' 's 'll é à í ж 島 🙂 <|endoftext|> the".split()
FRAGMENTS += "  \n\n\t\r\0\x1c\x85\xa0\u2003\u2028\u3000"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_vocabulary())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_vocabulary())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


def tokens_by_source(pieces):
    sequences = defaultdict(Counter)
    for piece in pieces:
        sequences[piece.sequence_id][piece.source] += piece.length
    return [sequences[sequence_id] for sequence_id in range(len(sequences))]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_splitting_texts_preserves_token_ids(tokenizer, encoder, texts):
    encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert list(map(unpacked, encoded)) == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_other_tokenizers_encode_texts_without_splitting():
    vocabulary = read_vocabulary(
        Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    )
    encoded = (
        Encoder(vocabulary).encode(pa.array([generate_text(1, 50), None])).to_pylist()
    )
    assert list(map(unpacked, encoded)) == [
        encode_text(Tokenizer.from_str(vocabulary), generate_text(1, 50)),
        [],
    ]


def test_schedule_matches_sequential_deficit_round_robin():
    lengths = [100, 400, 37, 50]
    shares = [Fraction(5, 8), Fraction(1, 8), Fraction(2, 8), 0]
    schedule = RoundRobin.of(lengths, shares, 3)
    sent, deficits, round_number = [0] * 4, [0] * 4, 0
    while sent != lengths:
        active_shares = [
            share * (n_sent < length)
            for share, n_sent, length in zip(shares, sent, lengths)
        ]
        for queue, share in enumerate(
            active_shares if any(active_shares) else [0, 0, 0, 1]
        ):
            rounds = np.array([round_number])
            queues = np.array([queue])
            assert schedule.sent(rounds, queues) == sent[queue] and schedule.turn_start(
                rounds, queues
            ) == sum(sent)
            quota, deficits[queue] = divmod(
                deficits[queue] + 3 * share / (sum(active_shares) or 1), 1
            )
            for _ in range(min(int(quota), lengths[queue] - sent[queue])):
                assert (
                    schedule.round_of(np.array([sent[queue]]), queues) == round_number
                )
                sent[queue] += 1
        round_number += 1


@pytest.mark.parametrize("mixture", [None, {"b": 0.9, None: 0, "absent": 0.05}])
def test_pieces_reconstruct_documents_and_fill_sequences(
    spark, tokenizer, as_if_vast, mixture
):
    rows = with_edge_case_rows([generate_text(i, 5 * i) for i in range(40)])
    rows = [
        (doc_id, text, [None, *"abcde"][(doc_id or 0) % 6]) for doc_id, text in rows
    ]
    rows += [
        (doc_id, generate_text(doc_id, 3), f"one of more than fit {doc_id}")
        for doc_id in range(100, 400)
    ]
    pieces = pack_documents(make_documents_df(spark, rows), 256, mixture).collect()
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = [*encode_text(tokenizer, text), 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    actual = [
        (p.doc_id, p.doc_tokens, *token)
        for p in pieces
        for token in enumerate(unpacked(p.ids), p.start)
    ]
    assert Counter(actual) == expected
    assert all(
        0 < piece.length == len(piece.ids) / 4 <= 256 - piece.offset for piece in pieces
    )
    positions = [
        256 * piece.sequence_id + piece.offset + i
        for piece in pieces
        for i in range(piece.length)
    ]
    assert sorted(positions) == list(range(expected.total()))


def test_each_sequence_matches_source_mixture(spark):
    rows = [
        (doc_id, generate_text(doc_id, 100), "aaaabbc"[doc_id % 7])
        for doc_id in range(70)
    ]
    pieces = pack_documents(make_documents_df(spark, rows), 128).collect()
    *full_sequences, last_sequence = tokens_by_source(pieces)
    totals = sum(full_sequences, last_sequence)
    assert all(
        abs(counts[source] - 128 * totals[source] / totals.total()) < 3
        for counts in full_sequences
        for source in "abc"
    )
    assert normalize_rows(
        pack_documents(make_documents_df(spark, rows[::-1]).repartition(5), 128)
    ) == normalize_rows(pieces)

    sequences = tokens_by_source(
        pack_documents(
            make_documents_df(spark, rows), 128, {"c": 0.5, "b": 0.3}
        ).collect()
    )
    targets = {"a": 25.6, "b": 38.4, "c": 64}
    assert all(
        abs(counts[source] - targets[source]) < 3
        for counts in sequences[: totals["c"] // 64]
        for source in "abc"
    )


def test_larger_window_preserves_mixture_with_fewer_splits(spark):
    docs = make_documents_df(
        spark, [(doc_id, "the " * 60, str(doc_id % 8)) for doc_id in range(160)]
    )
    pieces = pack_documents(docs, 128, window=16).collect()
    assert len(pieces) < pack_documents(docs, 128).count() / 2
    sequences = tokens_by_source(pieces)
    for start in range(0, len(sequences) - 16, 16):
        assert sum(sequences[start : start + 16], Counter()) == {
            str(source): 256 for source in range(8)
        }


@pytest.mark.parametrize("n_sources", [100, 1000])
def test_many_sources_stay_within_one_quantum_of_target_share(spark, n_sources):
    rows = [
        (i, "the " * (20_000 // n_sources), f"source {i}") for i in range(n_sources)
    ]
    *full_sequences, _ = tokens_by_source(
        pack_documents(make_documents_df(spark, rows), 2048).collect()
    )
    cumulative_counts, quantum = Counter(), 2048 / n_sources
    for n_sequences, counts in enumerate(full_sequences, 1):
        cumulative_counts += counts
        assert all(
            abs(cumulative_counts[source] - n_sequences * quantum) <= quantum + 1
            for _, _, source in rows
        )


@pytest.mark.parametrize(
    ("n_documents", "last"), [(12, [1] * 4), (11, [1, 1, 1, 0, 0, 0, 0, 0])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, n_documents, last
):
    pieces_df = pack_documents(
        make_documents_df(spark, [(doc_id, "") for doc_id in range(n_documents)]), 8
    )
    expected = [
        (0, 8, list(range(8)), [1] * 8),
        (1, n_documents - 8, list(range(n_documents - 8)), last),
    ]
    assert normalize_rows(assemble_sequences(pieces_df, 8)) == normalize_rows(expected)


def test_handles_empty_input(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []


def test_missing_source_column_is_treated_as_single_source(spark):
    (piece,) = pack_documents(
        make_documents_df(spark, [(1, "")]).drop("source")
    ).collect()
    assert (piece.source, piece.length) == (None, 1)
