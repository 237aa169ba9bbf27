"""Test the suffix sorter against a string sort, and passage removal against brute-force sliding-window counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    spy_on_first_arg,
    normalize_rows,
    generate_text,
    with_edge_case_rows,
)
from tremorlake.llm import repeated_passages
from tremorlake.llm.repeated_passages import (
    remove_passages_with_report,
    remove_repeated_passages,
    repeated_spans,
)
from tremorlake.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter


def find_repeated_spans(texts, min_length):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[pos : pos + min_length]
        for text in texts
        for pos in range(len(text) - min_length + 1)
    )
    for text in texts:
        repeat_mask = bytearray(len(text))
        for pos in range(len(text) - min_length + 1):
            if counts[text[pos : pos + min_length]] > 1:
                repeat_mask[pos : pos + min_length] = b"x" * min_length
        deduped_text = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield len(text), [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], deduped_text


def remove_and_find_remaining_repeats(texts):
    """Yield each text's result of removing 400+ byte repeats, plus remaining 200+ byte repeat spans over 50 words."""
    removals, texts = list(find_repeated_spans(texts, 400)), [
        (text or "").encode() for text in texts
    ]

    def get_window_starts(text, removed_spans):
        boundaries = [
            0,
            *(boundary for span in removed_spans for boundary in span),
            len(text),
        ]
        return [
            pos
            for start, end in zip(boundaries[::2], boundaries[1::2])
            for pos in range(start, end - 199)
        ]

    starts_per_text = [
        get_window_starts(text, removed_spans)
        for text, (_, removed_spans, _) in zip(texts, removals)
    ]
    counts = Counter(
        text[pos : pos + 200]
        for text, starts in zip(texts, starts_per_text)
        for pos in starts
    )
    for text, starts, removal in zip(texts, starts_per_text, removals):
        repeat_mask = bytearray(len(text))
        for pos in starts:
            if counts[text[pos : pos + 200]] > 1:
                repeat_mask[pos : pos + 200] = b"x" * 200
        spans = (match.span() for match in re.finditer(b"x+", repeat_mask))
        yield *removal, [
            (start, end) for start, end in spans if len(text[start:end].split()) > 50
        ]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize("depth", [1, 5, 64, 65, 127, 128, 200, 400, 1000])
def test_sorts_suffixes_and_flags_ties(depth):
    rng = random.Random(depth)
    phrases = [
        bytes(rng.choices(b"\0a\xff", k=length)) for length in (1, 2, 70, 150, 450)
    ] + [b"ab" * 300, bytes(500)]
    text = b"".join(rng.choices(phrases, k=60))
    starts = np.arange(len(text) - depth + 1)
    buckets = list(SuffixSorter(text, depth).buckets(starts, bucket_size=1000))
    suffixes, differs_from_previous = map(np.concatenate, zip(*buckets))
    windows = [text[pos : pos + depth] for pos in suffixes]
    assert (
        len(buckets) > 1
        and sorted(suffixes) == list(starts)
        and windows == sorted(windows)
    )
    assert list(differs_from_previous) == [
        previous != window for previous, window in zip([None, *windows], windows)
    ]


@pytest.mark.parametrize("plan", ["many_partitions", "as_if_vast"])
def test_removal_matches_brute_force(spark, request, plan):
    request.getfixturevalue(plan)
    passage = generate_text(1, 90)
    article = generate_text(2, 700)
    at_threshold = "".join(f"{i:04}" for i in range(100))
    below_threshold = generate_text(3, 90).encode()[:399].hex()[:399]
    texts = [
        article,
        replace_random_words(article, 1, 4),
        generate_text(4, 30) + passage + generate_text(5, 99),
        passage + generate_text(6, 50) + passage,
        f"<{at_threshold}>{below_threshold}<",
        f"[{at_threshold}]{below_threshold}[",
        at_threshold[:200],
        at_threshold[200:],
        "z" * 400,
        "y" * 401,
        "ñandú " * 20_000,
        "é" + generate_text(7, 80),
        "©" + generate_text(7, 80),
    ]
    rows = with_edge_case_rows(texts)
    expected = [
        (doc_id, *result)
        for (doc_id, _), result in zip(
            rows, find_repeated_spans([text for _, text in rows], 400)
        )
    ]
    assert [row[2] for row in expected[4:10]] == [
        [(1, 401)],
        [(1, 401)],
        [],
        [],
        [],
        [(0, 401)],
    ]
    assert normalize_rows(
        remove_repeated_passages(make_documents_df(spark, rows))
    ) == normalize_rows(expected)


def test_repeats_below_removal_threshold_are_reported_by_word_count(spark, as_if_vast):
    at_threshold, below_threshold = (
        " ".join(f"{prefix}{n:03}" for n in range(n_words))
        for prefix, n_words in (("é", 51), ("w", 50))
    )
    article = generate_text(1, 200)
    texts = [
        f"<{at_threshold}>{below_threshold}<",
        f"{article}[{at_threshold}]{below_threshold}[",
        article,
        f"({below_threshold})",
        at_threshold[:199],
    ]
    rows = with_edge_case_rows(texts)
    expected = [
        (doc_id, *result)
        for (doc_id, _), result in zip(
            rows, remove_and_find_remaining_repeats([text for _, text in rows])
        )
    ]
    assert [len(row[4]) for row in expected[:5]] == [1, 1, 0, 0, 0] and expected[0][
        4
    ] == [(1, 306)]
    assert normalize_rows(
        remove_passages_with_report(make_documents_df(spark, rows))
    ) == normalize_rows(expected)


def test_empty_input_returns_empty_report(spark):
    assert remove_passages_with_report(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("length", [3, 50, 400])
def test_skewed_anchors_are_split_without_losing_spans(
    spark, as_if_vast, monkeypatch, length
):
    sort_inputs = spy_on_first_arg(monkeypatch, repeated_passages, "_sort_blocks")
    passage = generate_text(1, 100)
    line = generate_text(2, 45)
    texts = [
        generate_text(10 + n, 20)
        + passage
        + generate_text(100 + n, 60)
        + line
        + generate_text(200 + n, 20)
        for n in range(40)
    ]
    texts += [generate_text(3, 150)] * 20 + [
        replace_random_words(generate_text(3, 150), n, 1) for n in range(20)
    ]
    spans_df = repeated_spans(
        make_documents_df(spark, list(enumerate(texts))), length, max_pieces=4
    )
    expected = [
        (doc_id, *span)
        for doc_id, (_, spans, _) in enumerate(find_repeated_spans(texts, length))
        for span in spans
    ]
    assert normalize_rows(
        spans_df.select("doc.doc_id", "start", "end")
    ) == normalize_rows(expected)
    group_sizes = [
        size
        for pieces_df in sort_inputs
        for _, size in pieces_df.groupBy("heap").count().collect()
    ]
    assert len(sort_inputs) > 1 and np.mean(group_sizes) <= 4 and max(group_sizes) < 20


def test_removal_is_noop_for_empty_or_short_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
    assert normalize_rows(
        remove_repeated_passages(make_documents_df(spark, [(1, "ab")]))
    ) == normalize_rows([(1, 2, [], b"ab")])
