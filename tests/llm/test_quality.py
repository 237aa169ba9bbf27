"""Test the additive model against a reference fit and holdout data, and the quality classifier on synthetic text."""

from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_documents_df, generate_text, with_edge_case_rows
from tremorlake.llm.additive_model import AdditiveModel, CyclicBoostingParams
from tremorlake.llm.quality import (
    FEATURES,
    fit_quality_model,
    model_to_table,
    model_from_table,
    quality_score,
    extract_text_features,
)
from tremorlake.sources.tables import create_local_table


def generate_low_quality_text(seed: int) -> str:
    """Generate deliberately degraded text to use as a negative example."""
    words = generate_text(seed, 60).split()
    return ["!! ".join(words).upper(), " | ".join(words), f"{words[0]} " * 60][seed % 3]


def make_labels_df(spark, rows):
    return create_local_table(spark, rows, "doc_id bigint, quality int")


def fit_and_score_holdout(label_fn, params):
    features = np.random.default_rng(1).uniform(-1, 1, (4000, 4))
    model = AdditiveModel.fit(features[:3000], label_fn(features[:3000]), params)
    return model, np.mean(
        (model.probabilities(features[3000:]) > 0.5) == label_fn(features[3000:])
    )


def reference_fit(features, labels, edges, params):
    """Return per-row probabilities from an exhaustive shallow-tree search on raw rows, without bins or lookup tables."""
    log_odds = np.full(
        len(labels), np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    )

    def find_best_tree(trees):
        probs = 1 / (1 + np.exp(-log_odds))
        candidates = []
        for leaf_ids in trees:
            gain, steps = 0, np.zeros(len(labels))
            for mask in (leaf_ids == leaf_id for leaf_id in set(leaf_ids)):
                residual = (labels - probs)[mask].sum()
                hessian = (probs * (1 - probs))[mask].sum()
                steps[mask] = residual / (hessian + params.ridge)
                gain += residual**2 / (hessian + params.ridge)
            candidates.append((gain, params.learning_rate * steps))
        return max(candidates, key=lambda tree: tree[0])

    def fit_two_split_tree(feature_a, feature_b):
        split_masks = (
            [features[:, i] > edge for edge in [*edges[i], np.inf]]
            for i in (feature_a, feature_b)
        )
        return find_best_tree(
            2 * mask_a + mask_b for mask_a, mask_b in product(*split_masks)
        )

    for feature in list(range(len(edges))) * params.n_rounds:
        log_odds += fit_two_split_tree(feature, feature)[1]
    pairs = sorted(
        combinations(range(len(edges)), 2),
        key=lambda pair: -fit_two_split_tree(*pair)[0],
    )
    for pair in pairs[: params.n_pairs] * params.n_pair_rounds:
        log_odds += fit_two_split_tree(*pair)[1]
    return 1 / (1 + np.exp(-log_odds))


def test_lookup_tables_match_exhaustive_tree_search():
    rng = np.random.default_rng(2)
    params = CyclicBoostingParams(n_bins=10, n_rounds=5, n_pairs=2, n_pair_rounds=3)
    x = rng.normal(size=(300, 3))
    labels = (x[:, 0] ** 2 + 2 * x[:, 1] * x[:, 2] + rng.normal(size=300) > 1).astype(
        int
    )
    model = AdditiveModel.fit(x, labels, params)
    assert model.probabilities(x) == pytest.approx(
        reference_fit(x, labels, model.edges, params)
    )


def test_main_effects_learn_nonlinear_boundary():
    _, accuracy = fit_and_score_holdout(
        lambda x: x[:, 0] ** 2 + x[:, 1] ** 2 < 0.6, CyclicBoostingParams(n_pairs=0)
    )
    assert accuracy > 0.94


def test_interaction_is_learned_only_with_pairwise_term():
    def exclusive_or(x):
        return (x[:, 1] > 0) != (x[:, 3] > 0)

    assert fit_and_score_holdout(exclusive_or, CyclicBoostingParams(n_pairs=0))[1] < 0.6
    model, accuracy = fit_and_score_holdout(
        exclusive_or, CyclicBoostingParams(n_pairs=1)
    )
    assert (1, 3) in model.tables and accuracy > 0.93


def test_extracts_expected_text_features():
    features = extract_text_features(pa.array(["x", "Go go go, 1 antelope!", None, ""]))
    actual = dict(zip(FEATURES, features[1]))
    expected = {
        "share_of_upper_case": 1 / 21,
        "share_of_spaces": 4 / 21,
        "log_words": np.log(6),
        "mean_word_length": 3,
        "share_of_different_words": 3 / 5,
        "share_of_commonest_word": 3 / 5,
        "share_of_doubled_words": 2 / 5,
        "share_of_repeated_word_pairs": 1 / 5,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not features[2:].any()


@pytest.mark.parametrize("max_rows", [100, 1000])
def test_classifies_unlabelled_documents_correctly(spark, max_rows):
    is_high_quality = [i % 4 != 0 for i in range(300)]
    rows = with_edge_case_rows(
        [
            generate_text(i, 60) if is_high_quality[i] else generate_low_quality_text(i)
            for i in range(300)
        ]
    )
    docs_df = make_documents_df(spark, rows)
    edge_case_labels = [(None, 0), (200, None), (201, 7), (0, 0), (77777, 0), (9004, 1)]
    model = fit_quality_model(
        docs_df,
        make_labels_df(
            spark, [*enumerate(map(int, is_high_quality[:200])), *edge_case_labels]
        ),
        max_rows,
    )
    scores = docs_df.select("doc_id", quality_score(docs_df["text"], model)).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    scores = dict(scores)
    assert [scores[doc_id] >= 0.7 for doc_id in range(200, 300)] == is_high_quality[
        200:
    ]
    assert scores[9000] == scores[9001]


@pytest.mark.parametrize("n_labelled", [0, 60])
def test_model_table_round_trip_preserves_scores(spark, n_labelled):
    features = extract_text_features(
        pa.array(
            [
                generate_text(i, 40) if i % 4 else generate_low_quality_text(i)
                for i in range(100)
            ]
        )
    )
    model = AdditiveModel.fit(features[:n_labelled], np.arange(n_labelled) % 4 > 0)
    restored = model_from_table(model_to_table(spark, model).repartition(3))
    assert restored.tables.keys() == model.tables.keys()
    assert restored.probabilities(features) == pytest.approx(
        model.probabilities(features)
    )


def test_rejects_model_with_unknown_features(spark):
    with pytest.raises(ValueError, match="colour"):
        model_from_table(
            spark.sql(
                "SELECT array('colour') features, array(array(0D)) edges, array(0D, 1D) log_odds"
            )
        )


def test_handles_empty_labels_or_documents(spark):
    docs_df = make_documents_df(spark, [(1, "a"), (2, None)])
    empty_df = make_documents_df(spark, [])
    model = fit_quality_model(docs_df, make_labels_df(spark, []))
    assert [
        score
        for (score,) in docs_df.select(quality_score(docs_df["text"], model)).collect()
    ] == [0.5, 0.5]
    model = fit_quality_model(empty_df, make_labels_df(spark, [(1, 1)]))
    assert empty_df.select(quality_score(empty_df["text"], model)).collect() == []
