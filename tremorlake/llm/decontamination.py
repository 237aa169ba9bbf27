"""Detect benchmark contamination in training documents using a positional index of the corpus."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tremorlake.llm.frames import (
    doc_key,
    join_findings,
    merge_spans,
    materialize,
    materialize_and_count,
    materialize_in_small_batches,
)
from tremorlake.llm.positional_index import (
    ITEM_BLOCK_BYTES,
    build_positional_index,
    search_phrases,
)
from tremorlake.operators.ordering import Ranges
from tremorlake.operators.skew import join_lookup

# Target size of a broadcast benchmark chunk. Items are assigned by start offset, never split. Each chunk scans the index once.
BYTES_PER_PASS = 64 * 2**20


def find_benchmark_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    pass_bytes: int = BYTES_PER_PASS,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Match all word windows of ``benchmark(item_id, text)`` against a materialized index using ``search_phrases``.

    Items with no words or null text match nothing. Item ids are cast to strings, and null ids become empty strings.
    """
    chunk_matches = (
        search_phrases(index, chunk, window_words, slop, block_bytes)
        for chunk in _iter_benchmark_chunks(benchmark, pass_bytes)
    )
    return reduce(
        DataFrame.union,
        (materialize_in_small_batches(matches, "matches") for matches in chunk_matches),
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 2
) -> DataFrame:
    """Return ``(doc_id, n_words, hit_spans, item_ids, near_item_ids)`` for every input row.

    ``hit_spans`` holds the maximal ``(start, end)`` word spans covered by exact matches of benchmark windows, and
    ``item_ids`` the distinct matching items, sorted as strings. ``near_item_ids`` also includes items that match with
    up to ``slop`` inserted words. Null or empty text has no words. Ids may be null, and duplicate rows get the same
    result. Each text is indexed by a single task, however long it is. Empty input returns no rows.
    """
    index = materialize_in_small_batches(build_positional_index(docs), "index")
    matches = find_benchmark_matches(index, benchmark, window_words, slop)
    spans = (
        merge_spans(matches.filter("exact"))
        .groupBy("doc")
        .agg(expr("collect_list(struct(start, end)) AS spans"))
    )
    matched_items = matches.groupBy("doc").agg(
        expr("collect_set(item_id) FILTER (WHERE exact) AS items"),
        expr("collect_set(item_id) AS near_items"),
    )
    word_counts = index.selectExpr("inline(arrays_zip(docs, n_words))").toDF(
        "doc", "n_words"
    )
    return join_lookup(
        word_counts, matched_items.join(spans, "doc", "left"), ["doc"]
    ).selectExpr(
        "doc.doc_id",
        "n_words",
        "sort_array(coalesce(spans, array())) AS hit_spans",
        "sort_array(coalesce(items, array())) AS item_ids",
        "sort_array(coalesce(near_items, array())) AS near_item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows that contain a benchmark window, preserving all columns. Rows with null or empty text are kept."""
    index = materialize_in_small_batches(build_positional_index(docs), "index")
    matches = find_benchmark_matches(index, benchmark, window_words, slop)
    contaminated, n_contaminated = materialize_and_count(
        matches.select("doc").distinct(), "contaminated"
    )
    return join_findings(docs, doc_key(docs), contaminated, n_contaminated, "left_anti")


def _iter_benchmark_chunks(benchmark: DataFrame, pass_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark items as Arrow tables of roughly ``pass_bytes`` each."""
    items = benchmark.filter("text IS NOT NULL").selectExpr(
        "coalesce(string(item_id), '') AS item_id", "text"
    )
    size_expr = "(octet_length(item_id) + octet_length(text) + 8)"
    total_bytes = items.selectExpr(f"sum({size_expr})").first()[0] or 0
    if total_bytes <= pass_bytes:
        yield items.toArrow()
        return
    chunked = Ranges.of(items, ["item_id", "text"], size_expr).running_total("through")
    chunked = materialize(
        chunked.selectExpr(
            "item_id", "text", f"(through - {size_expr}) DIV {pass_bytes} AS part"
        ),
        "items",
    )
    for chunk_id in range(-(-total_bytes // pass_bytes)):
        yield chunked.filter(col("part") == chunk_id).drop("part").toArrow()
