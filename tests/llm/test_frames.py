"""Test joining documents to their findings, with and without a broadcast join."""

import pytest

from tests.llm.corpus import make_documents_df, normalize_rows, with_edge_case_rows
from tremorlake.llm.frames import (
    doc_key,
    join_findings,
    select_keyed_texts,
    materialize,
)
from tremorlake.operators import skew

ROWS = with_edge_case_rows([f"text {i}" for i in range(60)])


def has_finding(text):
    return len(text or "") % 2 == 0


def make_findings_df(docs):
    return (
        select_keyed_texts(docs)
        .filter("length(text) % 2 = 0")
        .selectExpr("doc", "length(text) AS n_chars")
        .distinct()
    )


@pytest.mark.parametrize(
    ("n_findings", "filter_words"), [(1, 1), (10**9, 1), (10**9, 1000)]
)
def test_join_results_are_independent_of_strategy_and_filter_saturation(
    spark, monkeypatch, n_findings, filter_words
):
    monkeypatch.setattr(skew, "FILTER_WORDS", filter_words)
    docs = make_documents_df(spark, ROWS).selectExpr("*", "1 AS _word", "2 AS _bits")
    left_df, semi_df, anti_df = (
        join_findings(docs, doc_key(docs), make_findings_df(docs), n_findings, how)
        for how in ("left", "left_semi", "left_anti")
    )
    assert (
        left_df.columns == [*docs.columns, "n_chars"]
        and semi_df.columns == anti_df.columns == docs.columns
    )
    expected_lengths = [
        (doc_id, len(text or "") if has_finding(text) else None)
        for doc_id, text in ROWS
    ]
    assert normalize_rows(left_df.select("doc_id", "n_chars")) == normalize_rows(
        expected_lengths
    )
    assert normalize_rows(semi_df.select("doc_id", "text")) == normalize_rows(
        row for row in ROWS if has_finding(row[1])
    )
    assert normalize_rows(anti_df.select("doc_id", "text")) == normalize_rows(
        row for row in ROWS if not has_finding(row[1])
    )


def test_texts_are_prefiltered_before_shuffle(spark, as_if_vast):
    docs = materialize(make_documents_df(spark, ROWS), "texts")
    unmatched_df = join_findings(
        docs,
        doc_key(docs),
        materialize(make_findings_df(docs), "findings"),
        1,
        "left_anti",
    )
    plan_lines = (
        unmatched_df._jdf.queryExecution().executedPlan().toString().splitlines()
    )
    scan_indices = [
        i for i, line in enumerate(plan_lines) if "FileScan" in line and "text#" in line
    ]
    assert len(scan_indices) == 2 and all(
        "BroadcastHashJoin" in plan_lines[i - 1] for i in scan_indices
    )
