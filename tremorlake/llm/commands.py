"""Run corpus jobs on your own Parquet tables. One job's saved output can be the next job's input documents."""

import json
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from tremorlake.llm.decontamination import drop_contaminated
from tremorlake.llm.graph_files import load_graph, save_graph
from tremorlake.llm.graph_search import TARGET_RECALL, search_graph
from tremorlake.llm.inner_product_search import quantize, top_inner_products
from tremorlake.llm.language_model import stupid_backoff_scores
from tremorlake.llm.near_duplicates import drop_near_duplicates
from tremorlake.llm.neighbour_graph import build_graph
from tremorlake.llm.packing import assemble_sequences, pack_documents
from tremorlake.llm.prefix_trie import collect_turns, build_prefix_trie, with_last_turns
from tremorlake.llm.quality import (
    MAX_TRAINING_ROWS,
    fit_quality_model,
    model_to_table,
    model_from_table,
    quality_score,
)
from tremorlake.llm.queries import GOOD_SCORE
from tremorlake.llm.repeated_passages import remove_repeated_passages
from tremorlake.llm.secret_scan import REDACTION_MARKER, redact_secrets
from tremorlake.llm.sharding import write_shards
from tremorlake.llm.url_filter import ALLOW, classify_urls
from tremorlake.llm.vector_codes import (
    VectorCodes,
    codebooks_to_table,
    codebooks_from_table,
    compress_vectors,
    encode_vectors,
)
from tremorlake.operators.skew import repartition_if_small


def judge_pages(
    spark: SparkSession,
    pages: str,
    rules: str,
    default: Literal["allow", "block"] = ALLOW,
) -> DataFrame:
    """Classify each page as allowed or blocked using the longest rule that matches its URL.

    Rules are read from a CSV file of any size with the columns verdict, host and path.
    """
    return classify_urls(
        spark.read.parquet(pages), spark.read.csv(rules, header=True), default
    )


def train_quality(
    spark: SparkSession, documents: str, labels: str, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Learn a quality model from labelled documents and list its lookup tables, to be saved for filter-quality."""
    return model_to_table(
        spark,
        fit_quality_model(
            _read(spark, documents), spark.read.parquet(labels), max_rows
        ),
    )


def filter_quality(
    spark: SparkSession, documents: str, model: str, threshold: float = GOOD_SCORE
) -> DataFrame:
    """Score documents with a saved quality model and keep those at or above the threshold."""
    docs = _read(spark, documents)
    return docs.filter(
        quality_score(docs["text"], model_from_table(spark.read.parquet(model)))
        >= threshold
    )


def deduplicate(spark: SparkSession, documents: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one document per duplicate cluster."""
    return drop_near_duplicates(_read(spark, documents))


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    window_words: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that contain a word n-gram from a benchmark item, allowing up to slop inserted words."""
    return drop_contaminated(
        _read(spark, documents), spark.read.parquet(benchmark), window_words, slop
    )


def redact(
    spark: SparkSession, documents: str, mark: str = REDACTION_MARKER
) -> DataFrame:
    """Replace the credentials in each document with a redaction marker."""
    return redact_secrets(_read(spark, documents), mark=mark)


def cut_repeats(
    spark: SparkSession, documents: str, min_length: int = 400
) -> DataFrame:
    """Return each document's repeated passages of at least min_length bytes and the bytes left after removing them."""
    return remove_repeated_passages(_read(spark, documents), min_length)


def perplexity(
    spark: SparkSession, documents: str, corpus: str | None = None, order: int = 3
) -> DataFrame:
    """Score each document with an n-gram model of a reference corpus or, by default, of all other documents."""
    return stupid_backoff_scores(
        spark.read.parquet(documents),
        spark.read.parquet(corpus) if corpus else None,
        order,
    )


def search(
    spark: SparkSession, queries: str, items: str, k: int = 10, scale: int = 1024
) -> DataFrame:
    """Find the top-k items by inner product for each query. Both tables need vec_id and embedding columns."""
    return top_inner_products(
        *(_read_quantized_vectors(spark, path, scale) for path in (queries, items)), k
    )


def search_nearby(
    spark: SparkSession,
    queries: str,
    items: str,
    k: int = 20,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Find the approximate top-k items by inner product for each query, using a neighbour graph of item embeddings."""
    graph = build_graph(_read_vectors(spark, items))
    return search_graph(
        graph, _read_vectors(spark, queries), k, target_recall=target_recall
    ).neighbours


def index_embeddings(spark: SparkSession, items: str, index: str) -> DataFrame:
    """Build the neighbour graph of the items' embeddings and write it to a new folder, for search-index."""
    return save_graph(build_graph(_read_vectors(spark, items)), index)


def search_index(
    spark: SparkSession,
    queries: str,
    index: str,
    k: int = 20,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Like search-nearby, on a graph that index-embeddings has built."""
    return search_graph(
        load_graph(spark, index),
        _read_vectors(spark, queries),
        k,
        target_recall=target_recall,
    ).neighbours


def compress(
    spark: SparkSession,
    embeddings: str,
    codebooks: str,
    n_parts: int = 8,
    n_entries: int = 16,
    scale: int = 4096,
) -> DataFrame:
    """Encode each embedding as one byte per subvector and write the codebooks to a new folder."""
    compressed = compress_vectors(
        _read_quantized_vectors(spark, embeddings, scale), n_parts, n_entries
    )
    codebooks_to_table(spark, compressed.codebooks).write.parquet(codebooks)
    return compressed.codes


def encode(
    spark: SparkSession, embeddings: str, codebooks: str, scale: int = 4096
) -> DataFrame:
    """Encode new embeddings with the codebooks saved by compress. The scale must match the one passed to compress."""
    loaded_codebooks = codebooks_from_table(spark.read.parquet(codebooks))
    return encode_vectors(
        _read_quantized_vectors(spark, embeddings, scale), loaded_codebooks
    ).codes


def decode(
    spark: SparkSession, codes: str, codebooks: str, scale: int = 4096
) -> DataFrame:
    """Reconstruct embeddings from their codes. The scale must match the one passed to compress."""
    decoded = VectorCodes(
        codebooks_from_table(spark.read.parquet(codebooks)), spark.read.parquet(codes)
    ).decoded()
    return decoded.select(
        "vec_id", transform("vector", lambda x: x / scale).alias("embedding")
    )


def shared_prefixes(
    spark: SparkSession,
    conversations: str,
    min_convs: int = 1,
    with_texts: bool = False,
) -> DataFrame:
    """Return the prefix trie of conversation turns, with the number of words saved by processing each prefix once.

    Only prefixes shared by at least min_convs conversations are included, optionally with the text of their last turn.
    """
    conversation_turns = collect_turns(spark.read.parquet(conversations))
    nodes = build_prefix_trie(conversation_turns).nodes.filter(
        col("n_convs") >= min_convs
    )
    return with_last_turns(nodes, conversation_turns) if with_texts else nodes


def shard(
    spark: SparkSession, documents: str, output: str, n_shards: int = 24
) -> DataFrame:
    """Write the documents to a new folder as shards of roughly equal byte size and return the shard sizes."""
    return write_shards(spark.read.parquet(documents), output, n_shards)


def pack(
    spark: SparkSession,
    documents: str,
    sequence_length: int = 2048,
    mixture: str = "{}",
    vocabulary: str | None = None,
    window: int = 1,
) -> DataFrame:
    """Tokenize the documents and pack them into padded sequences of token IDs.

    The mixture is a JSON object of target proportions by source, such as {"books": 0.3}. It is enforced within each
    window, whose size is given in sequences. A larger window splits fewer documents.
    """
    segments = pack_documents(
        _read(spark, documents),
        sequence_length,
        json.loads(mixture),
        vocabulary,
        window=window,
    )
    return assemble_sequences(segments, sequence_length)


def _read(spark: SparkSession, documents: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(documents))


def _read_vectors(spark: SparkSession, embeddings: str) -> DataFrame:
    return spark.read.parquet(embeddings).selectExpr("vec_id", "embedding AS vector")


def _read_quantized_vectors(
    spark: SparkSession, embeddings: str, scale: int
) -> DataFrame:
    return _read_vectors(spark, embeddings).withColumn(
        "vector", quantize(col("vector"), scale)
    )
