"""Test the corpus CLI commands on synthetic documents."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, normalize_rows, generate_text
from tests.llm.test_quality import generate_low_quality_text, make_labels_df
from tremorlake.cli import main
from tremorlake.llm import neighbour_graph
from tremorlake.llm.__main__ import PARSER
from tremorlake.llm.tokenizing import read_vocabulary
from tremorlake.llm.vector_codes import codebooks_to_table
from tremorlake.sources.tables import create_local_table


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command, passing DataFrames as Parquet paths, and reads its saved output."""

    def run_command(command, *args, **tables):
        for name, df in tables.items():
            df.write.parquet(path := str(tmp_path / f"{command}-{name}"))
            args += (f"--{name}", path)
        main([command, *map(str, args), "--save", str(tmp_path / command)], PARSER)
        return spark.read.parquet(str(tmp_path / command))

    return run_command


def test_judge_pages_loads_rules_from_csv(spark, run, tmp_path):
    (rules_path := tmp_path / "rules.csv").write_text(
        "host,verdict,path\na.example,allow,\na.example,block,/ads/\n"
    )
    urls = list(
        enumerate(["http://a.example", "http://a.example/ads/1", "http://b.example/"])
    )
    pages_df = create_local_table(spark, urls, "page_id bigint, url string")
    verdicts_df = run(
        "judge-pages", "--rules", rules_path, "--default", "block", pages=pages_df
    )
    assert [page.verdict for page in verdicts_df.orderBy("page_id").collect()] == [
        "allow",
        "block",
        "block",
    ]


def test_saved_quality_model_filters_unseen_documents(spark, run):
    docs = make_documents_df(
        spark,
        [
            (
                doc_id,
                (
                    generate_text(doc_id, 60)
                    if doc_id % 4
                    else generate_low_quality_text(doc_id)
                ),
            )
            for doc_id in range(120)
        ],
    )
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100)]
    )
    model_df = run(
        "train-quality", documents=docs.filter("doc_id < 100"), labels=labels_df
    )
    filtered_df = run(
        "filter-quality", documents=docs.filter("doc_id >= 100"), model=model_df
    )
    assert normalize_rows(filtered_df) == normalize_rows(
        docs.filter("doc_id >= 100 AND doc_id % 4 > 0")
    )


def test_commands_chain_from_documents_to_packed_sequences(spark, run, tmp_path):
    # The password is a dummy test value.
    docs = make_documents_df(
        spark,
        list(
            enumerate(["Use password=made-up-123 here."] * 2 + ["What is two and two?"])
        ),
    )
    benchmark_df = create_local_table(
        spark, [(1, "two and two")], "item_id bigint, text string"
    )
    docs = run(
        "decontaminate",
        documents=run("deduplicate", documents=docs),
        benchmark=benchmark_df,
    )
    shards_df = run(
        "shard",
        "--output",
        tmp_path / "shards",
        documents=run("redact", "--mark", "***", documents=docs),
    )
    assert [shard.n_docs for shard in shards_df.collect()] == [1]
    (sequence,) = run(
        "pack",
        "--sequence-length",
        9,
        documents=spark.read.parquet(str(tmp_path / "shards")),
    ).collect()
    expected_ids = [
        *Tokenizer.from_str(read_vocabulary()).encode("Use *** here.").ids,
        1,
    ]
    assert sequence.ids == expected_ids + [0] * (9 - len(expected_ids))


def test_cut_repeats_and_perplexity_commands(spark, run):
    docs = make_documents_df(spark, [(1, "a red fox"), (2, "my red fox!")])
    deduplicated_df = run("cut-repeats", "--min-length", 5, documents=docs)
    assert normalize_rows(deduplicated_df.select("doc_id", "kept")) == normalize_rows(
        [(1, b"a"), (2, b"my!")]
    )
    scores_df = run("perplexity", documents=docs, corpus=docs.filter("doc_id = 1"))
    assert dict(scores_df.select("doc_id", "n_unknown").collect()) == {1: 0, 2: 1}


def test_search_accepts_separate_query_and_item_tables(spark, run):
    vectors = [(1, [1.0, 0.0]), (2, [0.5, 9.0]), (3, [2.0, 0.0])]
    vectors_df = create_local_table(
        spark, vectors, "vec_id bigint, embedding array<double>"
    )
    top_k_df = run(
        "search",
        "--k",
        1,
        "--scale",
        2,
        queries=vectors_df.filter("vec_id = 1"),
        items=vectors_df.filter("vec_id > 1"),
    )
    assert normalize_rows(top_k_df) == normalize_rows([(1, 1, 3, 8)])


def test_compress_writes_codes_and_matching_codebooks(spark, run, tmp_path):
    embeddings_df = create_local_table(
        spark,
        [(1, [0.5, 0.25]), (2, [-1.0, 0.0])],
        "vec_id bigint, embedding array<float>",
    )
    codes_df = run(
        "compress",
        "--codebooks",
        tmp_path / "books",
        "--n-parts",
        1,
        "--scale",
        4,
        embeddings=embeddings_df,
    )
    assert normalize_rows(codes_df) == normalize_rows([(1, b"\0", 0), (2, b"\1", 0)])
    assert normalize_rows(
        spark.read.parquet(str(tmp_path / "books"))
    ) == normalize_rows([(0, 0, [2, 1]), (0, 1, [-4, 0])])


def test_saved_codebooks_encode_and_decode_new_embeddings(spark, run):
    rng = np.random.default_rng(1)
    codebooks = rng.integers(-4, 5, (2, 6, 2))
    subvectors = rng.integers(-6, 7, (200, 2, 2))
    invalid_rows = [
        (200, None),
        (201, [1.0, None]),
        (202, [float("nan")]),
        (203, [0.0] * 5),
    ]
    rows = [*enumerate((subvectors.reshape(200, 4) / 4).tolist()), *invalid_rows]
    embeddings_df = create_local_table(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).coalesce(2)
    codebooks_df = codebooks_to_table(spark, codebooks.tolist()).coalesce(1)
    codes_df = run(
        "encode", "--scale", 4, embeddings=embeddings_df, codebooks=codebooks_df
    )

    distances = np.square(subvectors[:, :, None] - codebooks).sum(axis=3)
    nearest = distances.argmin(axis=2)
    errors = distances.min(axis=2).sum(axis=1).tolist()
    assert normalize_rows(codes_df) == normalize_rows(
        zip(range(200), map(bytes, nearest.tolist()), errors)
    )
    decoded_df = run("decode", "--scale", 4, codes=codes_df, codebooks=codebooks_df)
    assert normalize_rows(decoded_df) == normalize_rows(
        enumerate((codebooks[[0, 1], nearest].reshape(200, 4) / 4).tolist())
    )


def test_search_index_uses_saved_graph_without_rebuilding(
    spark, run, tmp_path, monkeypatch
):
    vectors = [
        (1, [1.0, 0.0]),
        (2, [0.5, 9.0]),
        (3, [2.0, 0.0]),
        (4, [2.0, 0.0]),
        (5, None),
    ]
    vectors_df = create_local_table(
        spark, vectors, "vec_id bigint, embedding array<float>"
    ).coalesce(1)
    metadata_df = run(
        "index-embeddings", "--index", tmp_path / "graph", items=vectors_df
    )
    assert normalize_rows(metadata_df.drop("block_size")) == normalize_rows(
        [(3, 2, "float32")]
    )
    monkeypatch.delattr(neighbour_graph, "_descend")
    neighbours_df = run(
        "search-index",
        "--index",
        tmp_path / "graph",
        queries=vectors_df.filter("vec_id = 1"),
    )
    assert normalize_rows(neighbours_df) == normalize_rows(
        [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, 0.5)]
    )


def test_shared_prefixes_output_includes_texts(spark, run):
    # The conversation turns are synthetic test data.
    conversations = {
        1: ["Hi", None, "Bye"],
        2: ["Hi", None, "Why?"],
        3: ["Hi", "Yes?"],
        4: ["Other"],
    }
    rows = [
        (conv_id, turn, ["user", None][turn % 2], text)
        for conv_id in conversations
        for turn, text in enumerate(conversations[conv_id])
    ]
    turns_df = create_local_table(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    ).coalesce(1)
    nodes_df = run(
        "shared-prefixes", "--min-convs", 2, "--with-texts", conversations=turns_df
    )
    expected = [(0, 4, None, None), (1, 3, "user", "Hi"), (2, 2, "", "")]
    assert normalize_rows(
        nodes_df.select("depth", "n_convs", "role", "text")
    ) == normalize_rows(expected)
