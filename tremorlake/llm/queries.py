"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    lower,
    sha2,
    size,
    struct,
    transform,
    try_sum,
)

from tremorlake.llm.decontamination import build_contamination_report
from tremorlake.llm.frames import read_corpus_table
from tremorlake.llm.graph_search import search_graph
from tremorlake.llm.inner_product_search import quantize, top_inner_products
from tremorlake.llm.language_model import stupid_backoff_scores
from tremorlake.llm.near_duplicates import find_near_duplicate_classes
from tremorlake.llm.neighbour_graph import build_graph
from tremorlake.llm.packing import pack_documents
from tremorlake.llm.quality import fit_quality_model, quality_score
from tremorlake.llm.repeated_passages import remove_passages_with_report
from tremorlake.llm.secret_scan import BASE_RULES, find_secrets
from tremorlake.llm.sharding import assign_shards
from tremorlake.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tremorlake.llm.vector_codes import compress_vectors
from tremorlake.operators.skew import join_lookup, repartition_if_small

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
HELD_OUT = "crc32(cast(string(doc_id) AS binary)) % 4 <=> 2"
GOOD_SCORE = 0.7


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule that matches its URL. Unmatched pages are allowed."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def fit_and_score_quality(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> Column:
    """Fit a quality model on the labels in ``data_dir``, holding out a quarter, and return a score column for ``docs``."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~expr(HELD_OUT))
    return quality_score(docs["text"], fit_quality_model(docs, train_labels))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, whether it meets the threshold, and whether its label was held out."""
    docs = _read_documents(spark, data_dir)
    score = fit_and_score_quality(spark, docs, data_dir).alias("score")
    scored = docs.select("doc_id", expr(f"{HELD_OUT} AS held_out"), score)
    return scored.withColumn("predicted", (col("score") >= GOOD_SCORE).cast("int"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ten-word benchmark matches, and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return build_contamination_report(
        _read_documents(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(hit_spans, 0L, (total, span) -> total + span.end - span.start) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_spans) > 0 AS contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and report each document's removed bytes and a digest of the remainder.

    ``n_repeated`` counts the removed bytes plus the bytes in passages of over 50 words, and at least 200 bytes, that
    are still duplicated afterwards.
    """
    return remove_passages_with_report(
        _read_documents(spark, data_dir), 400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(concat(removed, leftover), 0L, (total, run) -> total + run.end - run.start) AS n_repeated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a weighted similarity of at least 0.8."""
    return find_near_duplicate_classes(_read_documents(spark, data_dir))


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th id, find the top 10 other embeddings by inner product, after quantizing to steps of 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, 10)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's score and perplexity under a stupid-backoff trigram model of all other documents."""
    return stupid_backoff_scores(read_corpus_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size. Adding a shard would require a full reassignment."""
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), 24
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "cast(NULL AS int) AS grown_shard",
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing layout for 2048-token sequences that each follow the source distribution of the corpus."""
    return with_checksums(pack_documents(_read_documents(spark, data_dir), 2048)).drop(
        "ids"
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode embeddings, quantized to 1/4096, as 8 codes from 16-entry codebooks, with per-vector and per-label error."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vector = explode(array(quantize(col("embedding"), 4096))).alias("vector")
    compressed = compress_vectors(
        embeddings.select("vec_id", "label", vector), 8, 16, 6, keep=["vec_id", "label"]
    )
    serialized_codebooks = ",".join(
        str(x)
        for codebook in compressed.codebooks
        for codeword in codebook
        for x in codeword
    )
    codes = compressed.codes.withColumn("label", struct("label"))
    label_errors = codes.groupBy("label").agg(try_sum("error").alias("label_error"))
    return join_lookup(codes, label_errors, ["label"], "inner").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th id, find the approximate top 20 other embeddings by inner product using graph search."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", "embedding AS vector"
    )
    return search_graph(
        build_graph(vectors), vectors.filter("vec_id % 20 = 0"), 20
    ).neighbours


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
