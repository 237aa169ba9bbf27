"""A document quality classifier: an additive model over language-agnostic, document-level features."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, xxhash64

from tremorlake.llm.additive_model import AdditiveModel, CyclicBoostingParams
from tremorlake.llm.arrays import (
    byte_lengths,
    flatten_bytes,
    find_runs,
    iter_text_chunks,
    ragged_indices,
)
from tremorlake.llm.words import Words
from tremorlake.operators.skew import broadcast_if_small
from tremorlake.sources.tables import create_local_table

MAX_TRAINING_ROWS = 50_000

CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\r\n",
    "stops": ".?",
    "pauses": ",;:",
    "exclamations": "!",
    "brackets": "<>[]{}()",
    "bars": "|/\\",
    "symbols": "#$%&*+=@^_~`",
}
FEATURES = (
    *(f"share_of_{class_name}" for class_name in CHARACTER_CLASSES),
    "log_bytes",
    "log_words",
    "mean_word_length",
    "share_of_short_words",
    "share_of_long_words",
    "share_of_different_words",
    "share_of_commonest_word",
    "share_of_doubled_words",
    "share_of_repeated_word_pairs",
)

_CLASS_INDEX_BY_BYTE = {
    ord(char): class_idx
    for class_idx, chars in enumerate(CHARACTER_CLASSES.values())
    for char in chars
}
_BYTE_CLASS_TABLE = bytes(
    _CLASS_INDEX_BY_BYTE.get(byte, len(CHARACTER_CLASSES)) for byte in range(256)
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    params: CyclicBoostingParams = CyclicBoostingParams(),
) -> AdditiveModel:
    """Fit a model to ``labels(doc_id, quality)`` using at most ``max_rows`` labelled documents, sampled by hash.

    Labels other than 0 and 1, including null, are ignored, as are labels with no matching document. If an id has
    several labels, the lowest is used. With no labelled documents, the model scores every text 0.5.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [extract_text_features(chunk) for chunk in iter_text_chunks(texts)]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1) * len(FEATURES), values.ravel()
        )

    sample_order = [xxhash64("doc_id"), "doc_id"]
    labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    sampled_labels = (
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, max_rows), "doc_id"
    )
    featurized_docs = labelled_docs.select(
        "doc_id",
        "label",
        arrow_udf(featurize, "array<double>")("text").alias("features"),
    )
    sample = (
        featurized_docs.distinct()
        .orderBy(*sample_order, "features")
        .limit(max_rows)
        .toArrow()
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return AdditiveModel.fit(features, sample["label"].to_numpy().astype(float), params)


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Return the probability that a text is high quality. It depends only on the text; null is treated as empty."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    model.probabilities(extract_text_features(chunk))
                    for chunk in iter_text_chunks(texts)
                ]
            )
        )

    return arrow_udf(score, "double")(text)


def model_to_table(spark: SparkSession, model: AdditiveModel) -> DataFrame:
    """Serialize a model for inspection or storage, with one ``(features, edges, log_odds)`` row per lookup table.

    Bin edges are inclusive upper bounds. Pairwise interaction tables are flattened in row-major order, and the
    intercept is stored as the row with no features.
    """
    rows = [
        (
            [FEATURES[idx] for idx in term],
            [model.edges[idx].tolist() for idx in term],
            table.ravel().tolist(),
        )
        for term, table in model.tables.items()
    ]
    schema = (
        "features array<string>, edges array<array<double>>, log_odds array<double>"
    )
    return create_local_table(spark, [([], [], [model.intercept]), *rows], schema)


def model_from_table(table: DataFrame) -> AdditiveModel:
    """Deserialize the output of ``model_to_table``, which has at most one row per feature and per feature pair."""
    edges, tables = [np.empty(0)] * len(FEATURES), {}
    for features, term_edges, log_odds in sorted(
        table.select("features", "edges", "log_odds").collect()
    ):
        if unknown := set(features) - set(FEATURES):
            raise ValueError(
                f"The model was fitted on other features: {sorted(unknown)}."
            )
        term = tuple(map(FEATURES.index, features))
        for idx, feature_edges in zip(term, term_edges):
            edges[idx] = np.array(feature_edges)
        tables[term] = np.reshape(
            log_odds, [len(feature_edges) + 1 for feature_edges in term_edges]
        )
    return AdditiveModel(edges, float(tables.pop(())), tables)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    n_texts = len(texts)
    n_classes = len(CHARACTER_CLASSES) + 1
    data, offsets = flatten_bytes(texts)
    n_bytes = np.diff(offsets)
    bin_indices = np.repeat(np.arange(n_texts) * n_classes, n_bytes) + np.frombuffer(
        data.translate(_BYTE_CLASS_TABLE), np.uint8
    )
    class_counts = np.bincount(bin_indices, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )[:, :-1]

    words = Words.of(texts)
    text_idx, position = ragged_indices(words.counts)
    n_terms = max(len(words.terms), 1)
    word_lengths = byte_lengths(words.terms)[words.ids]
    previous_ids = np.roll(words.ids, 1)
    term_run_starts, term_counts = find_runs(np.sort(text_idx * n_terms + words.ids))
    max_term_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_term_counts, text_idx[term_run_starts], term_counts)
    bigram_keys = (text_idx * n_terms + words.ids) * (n_terms + 1) + (
        previous_ids + 1
    ) * (position > 0)
    bigram_run_starts, bigram_counts = find_runs(np.sort(bigram_keys))
    word_totals = [
        np.bincount(text_idx, word_lengths, n_texts),
        np.bincount(text_idx, word_lengths <= 3, n_texts),
        np.bincount(text_idx, word_lengths >= 20, n_texts),
        np.bincount(text_idx[term_run_starts], minlength=n_texts),
        max_term_counts,
        np.bincount(text_idx, (words.ids == previous_ids) & (position > 0), n_texts),
        np.bincount(text_idx[bigram_run_starts], bigram_counts - 1, n_texts),
    ]
    return np.column_stack(
        [
            class_counts / np.maximum(n_bytes, 1)[:, None],
            np.log1p(n_bytes),
            np.log1p(words.counts),
            *(total / np.maximum(words.counts, 1) for total in word_totals),
        ]
    )
