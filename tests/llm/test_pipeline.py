"""Test the pipeline end to end on a synthetic corpus with a test case injected for each stage."""

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    generate_text,
    with_edge_case_rows,
)
from tests.llm.test_quality import generate_low_quality_text, make_labels_df
from tremorlake.llm.frames import materialize
from tremorlake.llm.tokenizing import read_vocabulary
from tremorlake.sources.tables import create_local_table

QUESTION = generate_text(777, 25)
# Dummy credential for testing.
SECRET = "password=made-up-123"
INJECTED_ROWS = [
    (200, generate_text(1, 150)),
    (201, replace_random_words(generate_text(2, 150), 1, 1)),
    (202, generate_text(202, 120) + QUESTION),
    (203, f"{generate_text(203, 150)}{SECRET} end."),
    (204, generate_low_quality_text(204)),
]


def make_data_dir(spark, base_dir, rows) -> str:
    tables = {
        "documents": make_documents_df(spark, rows).withColumn(
            "n_chars", length("text").cast("bigint")
        ),
        "labels": make_labels_df(
            spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)]
        ),
        "benchmark": create_local_table(
            spark, [(1, QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(base_dir / f"{name}.parquet"))
    return str(base_dir)


@pytest.fixture(scope="module")
def rows():
    return (
        with_edge_case_rows(
            [
                generate_text(i, 150) if i % 4 else generate_low_quality_text(i)
                for i in range(120)
            ]
        )
        + INJECTED_ROWS
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, rows) -> str:
    return make_data_dir(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_packed_token_ids_decode_to_cleaned_documents(spark, data_dir, rows):
    token_ids_by_doc = {}
    for piece in (
        corpus_pipeline.run_pipeline(spark, data_dir)
        .filter("doc_id BETWEEN 0 AND 999")
        .orderBy("start")
        .collect()
    ):
        token_ids_by_doc[piece.doc_id] = (
            token_ids_by_doc.get(piece.doc_id, [])
            + np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_str(read_vocabulary())
    expected = {doc_id: text for doc_id, text in rows[:120] if doc_id % 4}
    expected[203] = dict(INJECTED_ROWS)[203].replace(SECRET, "[REDACTED]")
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.PIPELINE_STAGES[:-1],
    ids=dict(corpus_pipeline.PIPELINE_STAGES[:-1]),
)
def test_stage_handles_edge_cases_and_drops_only_targeted_rows(
    spark, data_dir, name, stage
):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    output_df = materialize(stage(spark, docs, data_dir), name)
    removed_ids = dict(INJECTED_ROWS).keys() - {
        doc_id for (doc_id,) in output_df.select("doc_id").collect()
    }
    assert output_df.schema == docs.schema
    assert (
        removed_ids
        == {
            "quality": {204},
            "near_dedup": {200, 201},
            "decontamination": {202},
            "secrets": set(),
        }[name]
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, make_data_dir(spark, tmp_path, [])
        ).collect()
        == []
    )


def test_mask_secrets_handles_missing_n_chars_column(spark):
    docs = make_documents_df(spark, [(1, "nothing to hide")]).select("doc_id", "text")
    assert corpus_pipeline.mask_secrets(spark, docs, "").collect() == docs.collect()
