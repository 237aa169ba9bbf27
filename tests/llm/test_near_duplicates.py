"""Test DartMinHash against exact weighted Jaccard similarity, and duplicate classes against all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    spy_on_first_arg,
    normalize_rows,
    generate_text,
    with_edge_case_rows,
    split_words,
)
from tremorlake.llm import near_duplicates
from tremorlake.llm.dart_minhash import WeightedSets, signatures
from tremorlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)


def make_weighted_sets(*weights):
    set_indices, element_indices = np.nonzero(weights)
    return WeightedSets(
        set_indices,
        element_indices.astype(np.uint64) << 20,
        np.array(weights)[set_indices, element_indices],
        len(weights),
    )


def reference_duplicate_classes(rows):
    def count_shingles(text):
        words = split_words((text or "").lower())
        return Counter(
            tuple(words[i : i + 5]) or text or "" for i in range(max(len(words) - 4, 1))
        )

    counts, labels = [count_shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        intersection = sum(
            min(counts[a][shingle], counts[b][shingle])
            for shingle in counts[a].keys() & counts[b].keys()
        )
        if (
            intersection
            and intersection / (counts[a].total() + counts[b].total() - intersection)
            >= 0.8
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), label in zip(rows, labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(rows, labels)
            if other_label == label
        ]
        yield doc_id, min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        ), len(member_ids)


@pytest.mark.parametrize(
    ("n_elements", "scale"), [(1, 1), (3, 0.01), (40, 1), (40, 5000), (50_000, 2)]
)
def test_signature_match_rate_estimates_weighted_jaccard(n_elements, scale):
    weights_a, weights_b = np.random.default_rng(n_elements).exponential(
        scale, (2, n_elements)
    )
    minhashes = signatures(
        make_weighted_sets(weights_a, weights_b, np.zeros(n_elements), weights_a), 4000
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(minhashes[0] == minhashes[1]) == pytest.approx(similarity, abs=0.03)
    assert (
        minhashes[0].all()
        and (minhashes[0] == minhashes[3]).all()
        and not minhashes[2].any()
    )


def test_shingles_are_weighted_by_count():
    sets = WeightedSets.of_shingles(pa.array(["a b a b a b", None, "É, b", "é B"]), 3)
    assert list(sets.owner) == [0, 0, 2, 3] and list(sets.weight) == [2, 2, 1, 1]
    assert sets.element[2] == sets.element[3]


def test_classes_equal_brute_force(spark):
    article = generate_text(1, 300)
    edit_chain = [article]
    for step in range(6):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 5))
    borderline_texts = [
        replace_random_words(generate_text(2, 200), seed, 2 + seed % 4)
        for seed in range(24)
    ]
    other_texts = [
        article.upper(),
        "two words",
        "Two, words!",
        "two",
        "ha " * 100,
        "ha " * 90,
        "ha " * 20,
        generate_text(3, 100),
    ]
    rows = [
        *with_edge_case_rows(edit_chain + borderline_texts + other_texts),
        (None, article),
        (500, replace_random_words(generate_text(9003, 60_000), 1, 500)),
    ]
    result = find_near_duplicate_classes(make_documents_df(spark, rows)).collect()
    assert normalize_rows(row[:3] for row in result) == normalize_rows(
        reference_duplicate_classes(rows)
    )
    assert all(row.is_representative == (row.doc_id == row.class_id) for row in result)


def test_tiled_comparison_finds_duplicates_not_matching_bucket_leader(
    spark, as_if_vast, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE_TEXTS", 4)
    monkeypatch.setattr(
        near_duplicates,
        "signatures",
        lambda sets, size: np.ones((sets.n_sets, size), np.uint64),
    )
    rows = list(
        enumerate(
            replace_random_words(generate_text(i % 6, 150), i, i % 5) for i in range(36)
        )
    )
    classes_df = find_near_duplicate_classes(
        make_documents_df(spark, rows), SimilarityConfig(bands=1)
    )
    assert normalize_rows(classes_df.drop("is_representative")) == normalize_rows(
        reference_duplicate_classes(rows)
    )


def test_hot_bucket_comparisons_scale_linearly(spark, monkeypatch):
    round_inputs = spy_on_first_arg(monkeypatch, near_duplicates, "_links_within")
    duplicates = [generate_text(1, 300)] * 300 + [
        replace_random_words(generate_text(1, 300), seed, 2) for seed in range(300)
    ]
    with_boilerplate = [
        generate_text(2, 100) + generate_text(1000 + seed, 50) for seed in range(300)
    ]
    rewritten = [
        replace_random_words(generate_text(1, 300), seed, 12)
        for seed in range(300, 350)
    ]
    classes_df = find_near_duplicate_classes(
        make_documents_df(
            spark, list(enumerate(duplicates + with_boilerplate + rewritten))
        )
    )
    assert Counter(row.class_size for row in classes_df.collect()) == {600: 600, 1: 350}
    assert (
        len(round_inputs) == 1
        and round_inputs[0].count() < 601 * SimilarityConfig().bands / 2
    )


@pytest.mark.parametrize("plan", ["many_partitions", "as_if_vast"])
def test_keeps_one_row_per_duplicate_class(spark, request, plan):
    request.getfixturevalue(plan)
    rows = with_edge_case_rows(
        [
            generate_text(1, 200),
            replace_random_words(generate_text(1, 200), 1, 2),
            generate_text(1, 200),
            generate_text(2, 200),
        ]
    )
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert normalize_rows(deduplicated_df.select("doc_id", "text")) == normalize_rows(
        {row for row in rows if row[0] not in (1, 2, 9001)}
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_classes(make_documents_df(spark, [])).collect() == []
