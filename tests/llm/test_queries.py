"""Test the corpus queries on the sample tables against SQL or the reference implementations in the operator tests."""

import re
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import normalize_rows, split_words
from tests.llm.test_graph_search import validate_and_compute_recall
from tests.llm.test_near_duplicates import reference_duplicate_classes
from tests.llm.test_repeated_passages import remove_and_find_remaining_repeats
from tests.llm.test_sharding import get_shard_sizes
from tests.support import assert_matches_sql, get_data_dir
from tremorlake.llm import queries, queries_sql
from tremorlake.llm.tokenizing import read_vocabulary

# The base rules as a user would specify them: (regex, capture group, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


@pytest.fixture(scope="module")
def data_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir) -> dict:
    return read_column_by_id(data_dir, "documents")


def read_column_by_id(data_dir: str, table_name: str) -> dict:
    ids, values, *_ = (
        pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict().values()
    )
    return dict(zip(ids, values))


def digest(parts) -> str:
    return sha256(",".join(parts).encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["url_verdicts", "best_inner_products", "embedding_codes"]
)
def test_query_matches_sql(spark, data_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir),
        getattr(queries_sql, name.upper()),
        data_dir,
    )


def test_graph_neighbours_meet_recall_threshold(spark):
    embeddings = list(read_column_by_id(get_data_dir("sf0.1"), "embeddings").items())
    neighbours_df = queries.graph_neighbours(spark, get_data_dir("sf0.1"))
    assert (
        validate_and_compute_recall(
            neighbours_df,
            [row for row in embeddings if row[0] % 20 == 0],
            embeddings,
            20,
        )
        >= 0.9
    )


def test_secret_spans(spark, data_dir, texts):
    def summarize_secrets(text):
        matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        return *(
            sum(rule_index == n for _, rule_index, _ in matches) for n in range(3)
        ), digest(span for *_, span in matches)

    expected = [(doc_id, *summarize_secrets(text)) for doc_id, text in texts.items()]
    assert normalize_rows(
        queries.secret_spans(spark, data_dir).drop("spans")
    ) == normalize_rows(expected)


def test_quality_scores(spark, data_dir, texts):
    labels = read_column_by_id(data_dir, "labels")
    scored_rows = queries.quality_scores(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in scored_rows} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in texts
    }
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.95 and all(
        row.predicted == (row.score >= 0.7) for row in scored_rows
    )


def test_holdout_labels_do_not_affect_scores(spark, data_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_label_expr = f"if({queries.HELD_OUT}, 1 - quality, quality) AS quality"
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    before, after = (
        normalize_rows(queries.quality_scores(spark, input_dir))
        for input_dir in (data_dir, str(tmp_path))
    )
    assert before == after


def test_benchmark_overlap(spark, data_dir, texts):
    items_by_ngram = defaultdict(set)
    for item_id, text in read_column_by_id(data_dir, "benchmark").items():
        for pos in range(len(words := split_words(text)) - 9):
            items_by_ngram[tuple(words[pos : pos + 10])].add(str(item_id))

    def summarize_overlap(words):
        hits = {
            pos: items
            for pos in range(len(words))
            if (items := items_by_ngram.get(tuple(words[pos : pos + 10])))
        }
        items = sorted(set().union(*hits.values()))
        return (
            len(words),
            len({pos + offset for pos in hits for offset in range(10)}),
            len(items),
            digest(items),
            bool(hits),
        )

    expected = [
        (doc_id, *summarize_overlap(split_words(text)))
        for doc_id, text in texts.items()
    ]
    assert normalize_rows(
        queries.benchmark_overlap(spark, data_dir).drop("n_near_items")
    ) == normalize_rows(expected)


def test_repeated_bytes(spark, data_dir, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_text),
            len(removed_spans),
            sha256(deduped_text).hexdigest(),
            sum(b - a for a, b in removed_spans + remaining_spans),
        )
        for doc_id, (n_bytes, removed_spans, deduped_text, remaining_spans) in zip(
            texts, remove_and_find_remaining_repeats(texts.values())
        )
    ]
    assert normalize_rows(queries.repeated_bytes(spark, data_dir)) == normalize_rows(
        expected
    )


def test_near_duplicates(spark, data_dir, texts):
    classes_df = queries.near_duplicates(spark, data_dir).drop("is_representative")
    assert normalize_rows(classes_df) == normalize_rows(
        reference_duplicate_classes(list(texts.items()))
    )


def test_duplicates_have_much_lower_perplexity(spark, data_dir, texts):
    scores = queries.backoff_scores(spark, data_dir).toArrow().to_pandas()
    is_duplicate = scores.doc_id.map(texts).duplicated(keep=False)
    assert (
        len(scores) == len(texts)
        and scores.perplexity[is_duplicate].median()
        < scores.perplexity[~is_duplicate].median() / 100
    )


def test_shard_sizes_are_balanced(spark, data_dir, texts):
    shard_sizes = get_shard_sizes(queries.balanced_shards(spark, data_dir).collect())
    assert len(shard_sizes) == 24 and sum(shard_sizes) == sum(
        len(text.encode()) + 8 for text in texts.values()
    )
    assert shard_sizes[-1] - shard_sizes[0] < 0.001 * shard_sizes[0]


def test_packed_pieces(spark, data_dir, texts):
    encodings = Tokenizer.from_str(read_vocabulary()).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(token_ids[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    n_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert {piece.sequence_id for piece in pieces} == set(range(-(-n_tokens // 2048)))
