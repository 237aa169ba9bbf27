"""Read and write text documents, one document per file."""

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators.skew import ONE_TASK_BYTES, parallelism
from tremorlake.workspace import estimate_size_bytes, resolve_hadoop_path

BYTES_PER_TASK = 16 * 2**20


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under a directory or glob pattern as a ``(path, modified_at, body)`` row."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    # Spark assumes a 4 MB open cost per file, which would create a partition for every few dozen small documents.
    return _to_documents(files).coalesce(
        max(parallelism(files), estimate_size_bytes(files) // BYTES_PER_TASK)
    )


def stream_documents(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving files with the same schema as ``read_documents``."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    return _to_documents(reader.text(path, wholetext=True, recursiveFileLookup=True))


def _to_documents(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS modified_at",
        "value AS body",
    )


def write_documents(chunks: DataFrame, output_dir: str) -> None:
    """Write ``chunks(name, position, text)`` as one file per name, concatenating the text in position order.

    Each document is streamed to a hidden temp file and renamed, so readers and retried tasks never see a partial write.
    """
    filesystem, root = fs.FileSystem.from_uri(
        resolve_hadoop_path(chunks.sparkSession, output_dir)[1].toUri().toASCIIString()
    )
    filesystem.create_dir(root)
    chunks = chunks.select("name", "position", "text")
    repartition_args = (
        [parallelism(chunks)] if estimate_size_bytes(chunks) <= ONE_TASK_BYTES else []
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, runs in groupby(
            (run for batch in batches for run in _concat_text_by_name(batch)),
            key=itemgetter(0),
        ):
            parent = f"{root}/{name}".rpartition("/")[0]
            temp_path = f"{parent}/.{uuid.uuid4().hex}"
            filesystem.create_dir(parent)
            with filesystem.open_output_stream(temp_path) as file:
                file.writelines(text for _, text in runs)
            filesystem.move(temp_path, f"{root}/{name}")
        yield from ()

    sorted_chunks = chunks.repartition(*repartition_args, "name").sortWithinPartitions(
        "name", "position"
    )
    sorted_chunks.mapInArrow(write_partition, "name string").collect()


def _concat_text_by_name(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    """Return the name and concatenated text of each run of consecutive chunks with the same name."""
    names = pc.run_end_encode(batch["name"])
    texts = pc.binary_join(
        pa.ListArray.from_arrays([0, *names.run_ends.to_pylist()], batch["text"]), ""
    )
    return zip(names.values.to_pylist(), (text.as_buffer() for text in texts))
