"""Shared DataFrame helpers for the corpus operators.

Operators first project to ``doc_id`` and ``text``, so other input columns cannot collide with their internal ones.
Documents are keyed by id *and* text hash, so different texts stay distinct even when their ids are null or duplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, struct, xxhash64

from tremorlake.operators.skew import can_broadcast, split_by_bloom_filter
from tremorlake.sources.tables import table_path
from tremorlake.workspace import (
    FIXED_PLANS,
    estimate_size_bytes,
    resolve_hadoop_path,
    new_scratch_path,
    session_settings,
)

DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
BYTES_PER_FILE = 8 * 2**20
TEXT_BATCH_BYTES = 4 * 2**20

# A single row can be megabytes, so the writer checks page and row group sizes starting from the first row.
_SCRATCH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
# Session settings for iterative jobs. Spark deletes each query's shuffle files as soon as it finishes.
LOOP_SETTINGS = FIXED_PLANS | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, such as ``documents`` or ``embeddings``, from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(docs["text"], lit(""))


def doc_key(docs: DataFrame) -> Column:
    """Return the composite document key ``(doc_id, text_hash)``."""
    return struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty(docs)).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc, text)``, where ``doc`` is the document key."""
    return docs.select(doc_key(docs).alias("doc"), text_or_empty(docs).alias("text"))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as a compressed table in shared scratch storage. The table is deleted on application exit."""
    return _write_scratch(df, name)[0]


def materialize_in_small_batches(df: DataFrame, name: str) -> DataFrame:
    """Materialize a UDF over full texts using small Arrow batches, as both the JVM and Python hold them off-heap."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(TEXT_BATCH_BYTES)},
    ):
        return materialize(df, name)


def _write_scratch(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path), path


class IterationCheckpointer:
    """Checkpoint loop state, retaining only the latest checkpoint so disk usage does not grow with the iteration count."""

    def __init__(self, name: str):
        self._name, self._last = name, None

    def keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` and delete the previous checkpoint, whose DataFrame can no longer be read."""
        checkpoint, path = _write_scratch(df, self._name)
        if self._last:
            fs, hadoop_path = resolve_hadoop_path(df.sparkSession, self._last)
            fs.delete(hadoop_path, True)
        self._last = path
        return checkpoint


def materialize_and_count(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Materialize and count a DataFrame that is much smaller than the corpus.

    Partitions are coalesced based on estimated size before the write, to avoid one small file per task.
    """
    df = df.persist()
    try:
        n_rows = df.count()
        return (
            materialize(
                df.coalesce(estimate_size_bytes(df.select("*")) // BYTES_PER_FILE + 1),
                name,
            ),
            n_rows,
        )
    finally:
        df.unpersist()


def join_findings(
    df: DataFrame, join_key: Column, findings: DataFrame, n_findings: int, how: str
) -> DataFrame:
    """Left, semi or anti join full-text rows to ``findings(doc, ...)``, which covers a subset of them.

    If ``findings`` is too large to broadcast, a Bloom filter limits the shuffle to rows that may match. The remaining
    rows bypass the shuffle, at the cost of scanning ``df`` twice.
    """
    lookup = findings.withColumn("doc", struct("doc.*"))
    if can_broadcast(n_findings):
        return df.join(broadcast(lookup), join_key == lookup["doc"], how).drop(
            lookup["doc"]
        )
    candidates, unmatched = split_by_bloom_filter(
        df, xxhash64(join_key), findings, xxhash64("doc")
    )
    joined = candidates.join(lookup, join_key == lookup["doc"], how).drop(lookup["doc"])
    null_columns = [lit(None)] * (len(joined.columns) - len(df.columns))
    return (
        joined
        if how == "left_semi"
        else joined.union(unmatched.select("*", *null_columns))
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(doc, start, end)`` spans. Ends are exclusive."""
    window_spec = "PARTITION BY doc ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.selectExpr("doc", "start", "end", f"start > {prev_max_end} AS after_gap")
        .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS run")
        .groupBy("doc", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )
