"""Test phrase and proximity search on the positional index against a brute-force scan."""

import random
from itertools import groupby

import pytest

from tests.llm.corpus import (
    make_documents_df,
    normalize_rows,
    generate_text,
    with_edge_case_rows,
    split_words,
)
from tremorlake.llm import decontamination
from tremorlake.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
)
from tremorlake.llm.frames import materialize
from tremorlake.llm.positional_index import build_positional_index
from tremorlake.sources.tables import create_local_table

QUESTION = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    *[(9, "Short, ITEM")] * 2,
    (2, generate_text(9004, 30)),
    (3, None),
    (4, "?"),
    (None, "Él"),
]
TEXTS = [
    generate_text(1, 50),
    f"{generate_text(2, 20)} {QUESTION.upper().replace(' ', '_')} short item",
    "one two three four five six seven eight nine",
    "ten eleven twelve; él",
    "two three four five AND six seven eight nine ten eleven Él",
]


def make_benchmark_df(spark, items):
    return create_local_table(spark, items, "item_id bigint, text string")


def reference_matches(text, items, window_words, slop):
    words, matches = split_words(text), set()
    for item_id, item in items:
        item_key, item = "" if item_id is None else str(item_id), split_words(item)
        windows = {
            tuple(item[i : i + window_words])
            for i in range(max(len(item) - window_words + 1, 1))
        }
        for window in windows - {()}:
            for start in (i for i, word in enumerate(words) if word == window[0]):
                remaining_words = iter(
                    enumerate(words[start : start + len(window) + slop], start + 1)
                )
                ends = [
                    next((end for end, word in remaining_words if word == term), None)
                    for term in window
                ]
                if all(ends):
                    matches.add(
                        (item_key, start, ends[-1], ends[-1] - start == len(window))
                    )
    return matches


@pytest.mark.parametrize(
    ("slop", "pass_bytes", "block_bytes"),
    [(0, 10_000, 10_000), (2, 150, 150), (1, 10_000, 20)],
)
def test_matches_equal_brute_force(spark, slop, pass_bytes, block_bytes):
    rng = random.Random(slop)
    rows = [
        (doc_id, " ".join(rng.choices("aaabbcde", k=rng.randint(0, 60))))
        for doc_id in range(60)
    ]
    items = [
        (item_id, " ".join(rng.choices("aabcdef", k=rng.randint(0, 8))))
        for item_id in range(20)
    ]
    index_df = materialize(
        build_positional_index(make_documents_df(spark, rows), segment_bytes=300),
        "index",
    )
    matches_df = find_benchmark_matches(
        index_df, make_benchmark_df(spark, items), 4, slop, pass_bytes, block_bytes
    ).distinct()
    expected = [
        (doc_id, *match)
        for doc_id, text in rows
        for match in reference_matches(text, items, 4, slop)
    ]
    assert normalize_rows(
        matches_df.select("doc.doc_id", "item_id", "start", "end", "exact")
    ) == normalize_rows(expected)


def test_index_is_scanned_once_for_multiple_item_blocks(spark, monkeypatch):
    scans = []
    original_search = decontamination.search_phrases
    monkeypatch.setattr(
        decontamination,
        "search_phrases",
        lambda *args: scans.append(args) or original_search(*args),
    )
    index_df = materialize(
        build_positional_index(
            make_documents_df(spark, list(enumerate(TEXTS))).coalesce(1), 100
        ),
        "index",
    )
    matches_df = find_benchmark_matches(
        index_df, make_benchmark_df(spark, BENCHMARK_ITEMS), block_bytes=1
    ).distinct()
    expected = [
        (doc_id, *match)
        for doc_id, text in enumerate(TEXTS)
        for match in reference_matches(text, BENCHMARK_ITEMS, 10, 0)
    ]
    assert normalize_rows(
        matches_df.select("doc.doc_id", "item_id", "start", "end", "exact")
    ) == normalize_rows(expected)
    assert len(scans) == 1


def test_report_includes_every_input_row(spark):
    def expected_report(text):
        matches = reference_matches(text, BENCHMARK_ITEMS, 10, 2)
        matched_positions = sorted(
            {
                position
                for _, start, end, exact in matches
                if exact
                for position in range(start, end)
            }
        )
        runs = [
            list(run)
            for _, run in groupby(
                enumerate(matched_positions), lambda pair: pair[1] - pair[0]
            )
        ]
        exact_items = {match[0] for match in matches if match[3]}
        near_items = {match[0] for match in matches}
        spans = [(run[0][1], run[-1][1] + 1) for run in runs]
        return len(split_words(text)), spans, sorted(exact_items), sorted(near_items)

    assert expected_report(TEXTS[1]) == (34, [(20, 34)], ["10", "9"], ["10", "9"])
    assert expected_report(TEXTS[4]) == (12, [(11, 12)], [""], ["", "10"])
    rows = with_edge_case_rows(TEXTS)
    report_df = build_contamination_report(
        make_documents_df(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert normalize_rows(report_df) == normalize_rows(
        (doc_id, *expected_report(text)) for doc_id, text in rows
    )


def test_drops_only_contaminated_rows(spark, as_if_vast):
    rows = [*with_edge_case_rows(TEXTS), (None, QUESTION), (0, QUESTION)]
    docs = make_documents_df(spark, rows)
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs.columns
    expected = [
        row for row in rows if not reference_matches(row[1], BENCHMARK_ITEMS, 10, 0)
    ]
    assert normalize_rows(clean_df.select("doc_id", "text")) == normalize_rows(expected)


def test_handles_empty_inputs(spark):
    assert (
        build_contamination_report(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    for text, items, n_words in [("a b", [], 2), (None, BENCHMARK_ITEMS, 0)]:
        report_df = build_contamination_report(
            make_documents_df(spark, [(1, text)]), make_benchmark_df(spark, items)
        )
        assert normalize_rows(report_df) == normalize_rows([(1, n_words, [], [], [])])
