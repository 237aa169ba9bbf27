"""Product quantization (Jegou, Douze and Schmid, 2011) in exact integer arithmetic over Hilbert-ordered blocks.

Each vector is split into equal-length subvectors (*parts*), and each subvector is replaced by the index of the nearest
centroid (*entry*) in the codebook for its subspace. The codebooks are trained on all rows with k-means.

The vectors are packed once into *segments* of bounded size. Within a segment, the subvectors of each subspace are sorted
along a Hilbert curve and split into flat blocks that store their bounding box and sum. Each iteration uses box-to-centroid
distances to prune the centroids that cannot be nearest to any point in a block. A block with a single candidate left
contributes its precomputed sum; the others compute distances to their candidates only. Vectors are never shuffled: each
iteration shuffles one codebook-sized table of partial totals per task.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, size, struct
from pyspark.sql.types import ArrayType, StructType

from tremorlake.llm.arrays import to_binary_column, to_padded_matrix, rebatch_to_tables
from tremorlake.llm.frames import materialize
from tremorlake.sources.tables import create_local_table

COMPONENTS_PER_SEGMENT = 2**20
BLOCK_SIZE = 16

_INT64_MAX = 2**63 - 1
_ARRAY_COLUMNS = ["order", "points", "low", "high", "sums"]
_SEGMENT_SCHEMA = ", ".join(
    ["n_rows int", *(f"{name} binary" for name in _ARRAY_COLUMNS)]
)


@dataclass(frozen=True)
class VectorCodes:
    """Quantized vectors. ``codebooks[part][entry]`` is a centroid, and ``codes`` has one row per vector."""

    codebooks: list[list[list[int]]]
    codes: DataFrame

    def decoded(self) -> DataFrame:
        """Return the codes with their reconstructed ``vector``."""
        codebooks = np.array(self.codebooks, np.int64)

        def decode(codes: pa.Array) -> pa.Array:
            centroid_ids = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
                len(codes), len(codebooks)
            )
            offsets = np.arange(len(codes) + 1) * codebooks[:, 0].size
            return pa.ListArray.from_arrays(
                offsets, codebooks[np.arange(len(codebooks)), centroid_ids].ravel()
            )

        return self.codes.withColumn(
            "vector", arrow_udf(decode, "array<bigint>")("code")
        )


def compress_vectors(
    vectors: DataFrame,
    n_subvectors: int = 8,
    n_centroids: int = 16,
    max_iterations: int = 6,
    keep: Sequence[str] = ("vec_id",),
    components_per_segment: int = COMPONENTS_PER_SEGMENT,
) -> VectorCodes:
    """Train codebooks on integer ``vectors(vec_id, vector)`` and encode every row.

    The codes contain the ``keep`` columns, a ``code`` with one byte per subvector, and ``error``, the squared
    reconstruction error. Codebooks are initialized from the vectors with the lowest ids. Each iteration assigns every
    subvector to its nearest centroid (lowest index on ties) and updates each non-empty cluster's centroid to the mean
    of its subvectors, rounded down.

    Vectors that are null or contain a null are dropped. Shorter vectors, including empty ones, are zero-padded to the
    longest length, rounded up to a multiple of ``n_subvectors``. Duplicate rows each count. Null ids sort last, and ties
    on id are broken by vector. With fewer than ``n_centroids`` vectors, each codebook has one centroid per vector. Empty
    input produces empty codebooks and no codes. ``error`` saturates at the int64 maximum.
    """
    if n_subvectors < 1 or not 0 < n_centroids <= 256 or {"code", "error"} & set(keep):
        raise ValueError(
            "There must be a part, 1 to 256 entries, and no kept column called code or error."
        )
    df = vectors.select(
        struct(*keep).alias("kept"), "vec_id", col("vector").cast("array<bigint>")
    )
    df = df.filter("NOT exists(vector, x -> x IS NULL)")
    subvector_dim = max(
        -(-(df.agg(F.max(size("vector"))).first()[0] or 0) // n_subvectors), 1
    )
    seed_vectors = (
        df.orderBy(asc_nulls_last("vec_id"), "vector")
        .limit(n_centroids)
        .select("vector")
        .toArrow()
    )
    codebooks = _split_subvectors(seed_vectors["vector"], n_subvectors, subvector_dim)

    segments = materialize(
        _build_segments(
            df.drop("vec_id"), n_subvectors, subvector_dim, components_per_segment
        ),
        "segments",
    )
    for _ in range(max_iterations):
        previous_codebooks = codebooks
        codebooks = _update_centroids(segments, codebooks)
        if np.array_equal(previous_codebooks, codebooks):
            break
    return VectorCodes(
        codebooks.tolist(), materialize(_encode(segments, codebooks), "codes")
    )


def encode_vectors(
    vectors: DataFrame,
    codebooks: list[list[list[int]]],
    keep: Sequence[str] = ("vec_id",),
    components_per_segment: int = COMPONENTS_PER_SEGMENT,
) -> VectorCodes:
    """Encode ``vectors`` with pretrained codebooks in a single pass, without materializing or shuffling them.

    Rows are handled as in ``compress_vectors``. Vectors with more dimensions than the codebooks cover are also dropped,
    since no code can represent them.
    """
    codebook_array = np.array(codebooks, np.int64)
    if (
        codebook_array.ndim != 3
        or not codebook_array.size
        or codebook_array.shape[1] > 256
        or {"code", "error"} & set(keep)
    ):
        raise ValueError(
            "Every part needs 1 to 256 entries, and no kept column may be called code or error."
        )
    n_subvectors, _, subvector_dim = codebook_array.shape
    df = vectors.select(
        struct(*keep).alias("kept"), col("vector").cast("array<bigint>")
    )
    df = df.filter(
        f"NOT exists(vector, x -> x IS NULL) AND size(vector) <= {n_subvectors * subvector_dim}"
    )
    return VectorCodes(
        codebooks,
        _encode(
            _build_segments(df, n_subvectors, subvector_dim, components_per_segment),
            codebook_array,
        ),
    )


def codebooks_to_table(
    spark: SparkSession, codebooks: list[list[list[int]]]
) -> DataFrame:
    """Convert codebooks to a DataFrame with one ``(part, entry, components)`` row per centroid, to inspect or save."""
    rows = [
        (subspace, *entry)
        for subspace, codebook in enumerate(codebooks)
        for entry in enumerate(codebook)
    ]
    return create_local_table(
        spark, rows, "part int, entry int, components array<bigint>"
    )


def codebooks_from_table(df: DataFrame) -> list[list[list[int]]]:
    """Collect codebooks from a DataFrame produced by ``codebooks_to_table``."""
    sorted_rows = sorted(df.select("part", "entry", "components").collect())
    return [
        [row.components for row in group]
        for _, group in groupby(sorted_rows, lambda row: row.part)
    ]


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Compute each point's Hilbert index within the points' bounding box, using the transform of Skilling (2004)."""
    axes = points.T[:63].astype(float)
    n_bits = min(63 // len(axes), len(points).bit_length() // len(axes) + 2, 16)
    axes -= axes.min(axis=1, keepdims=True)
    axes = np.ascontiguousarray(
        (axes * 2**n_bits / (axes.max() + 1)).clip(max=2**n_bits - 1), np.uint16
    )
    for bit in reversed(range(1, n_bits)):
        low_bits_mask = np.uint16(2**bit - 1)
        for axis in axes:
            invert_mask = (axis >> bit & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(len(points), np.int64)
    for bit in reversed(range(n_bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


@dataclass(frozen=True)
class Blocks:
    """A segment's subvectors for one subspace. The last block is padded by repeating its last subvector."""

    order: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, subvectors: np.ndarray) -> "Blocks":
        """Sort the subvectors by Hilbert index and split them into blocks."""
        order = np.argsort(hilbert_keys(subvectors), kind="stable")
        points = subvectors[
            np.pad(order, (0, -len(order) % BLOCK_SIZE), "edge")
        ].reshape(-1, BLOCK_SIZE, subvectors.shape[1])
        sums = np.add.reduceat(subvectors[order], np.arange(0, len(order), BLOCK_SIZE))
        return cls(order, points, points.min(axis=1), points.max(axis=1), sums)

    def shortlists(self, codebook: np.ndarray) -> np.ndarray:
        """Return a block-by-centroid mask of nearest-centroid candidates.

        A centroid is pruned if its minimum distance to the bounding box exceeds another centroid's maximum distance.
        """
        codebook = self._exact(codebook)
        low_gaps = self.low[:, None] - codebook
        high_gaps = codebook - self.high[:, None]
        min_distances = _squared_norms(np.maximum(np.maximum(low_gaps, high_gaps), 0))
        max_distances = _squared_norms(np.minimum(low_gaps, high_gaps))
        return min_distances <= max_distances.min(axis=1, keepdims=True)

    def nearest(
        self, codebook: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's nearest candidate and squared distance in block order, or -1 if it has none."""
        codebook = self._exact(codebook)
        centroid_ids = np.full(self.points.shape[:2], -1)
        min_distances = np.full(self.points.shape[:2], -1, codebook.dtype)
        for centroid_id, block_mask in enumerate(candidates.T):
            distances = _squared_norms(self.points[block_mask] - codebook[centroid_id])
            is_closer = (distances < min_distances[block_mask]) | (
                centroid_ids[block_mask] < 0
            )
            centroid_ids[block_mask] = np.where(
                is_closer, centroid_id, centroid_ids[block_mask]
            )
            min_distances[block_mask] = np.where(
                is_closer, distances, min_distances[block_mask]
            )
        return (
            centroid_ids.ravel()[: len(self.order)],
            min_distances.ravel()[: len(self.order)],
        )

    def totals(self, codebook: np.ndarray) -> np.ndarray:
        """Return, for each centroid, the sum of its assigned subvectors followed by their count."""
        candidates = self.shortlists(codebook)
        dtype = self._exact(codebook).dtype
        # The precomputed sums may have overflowed for very large components, so only use them when int64 is safe.
        use_block_sum = (candidates.sum(axis=1) == 1) & (dtype == np.int64)
        centroid_ids, _ = self.nearest(codebook, candidates & ~use_block_sum[:, None])
        point_indices = np.flatnonzero(centroid_ids >= 0)
        block_sizes = np.minimum(
            len(self.order) - BLOCK_SIZE * np.flatnonzero(use_block_sum), BLOCK_SIZE
        )
        assignments = np.append(
            candidates[use_block_sum].argmax(axis=1), centroid_ids[point_indices]
        )
        sums = np.vstack(
            [
                self.sums[use_block_sum],
                self.points.reshape(-1, codebook.shape[1])[point_indices],
            ]
        )
        partial_totals = np.column_stack(
            [sums, np.append(block_sizes, np.ones_like(point_indices))]
        ).astype(dtype)
        return np.array(
            [partial_totals[assignments == i].sum(axis=0) for i in range(len(codebook))]
        ).astype(object)

    def _exact(self, codebook: np.ndarray) -> np.ndarray:
        """Cast the codebook to a dtype in which squared distances to these blocks cannot overflow."""
        value_range = max(int(self.high.max()), int(codebook.max()), 0) - min(
            int(self.low.min()), int(codebook.min()), 0
        )
        return codebook.astype(
            np.int64 if value_range**2 * codebook.shape[1] <= _INT64_MAX else object
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _split_subvectors(
    vectors: pa.ChunkedArray, n_subvectors: int, subvector_dim: int
) -> np.ndarray:
    matrix = to_padded_matrix(
        vectors.combine_chunks(), n_subvectors * subvector_dim, np.int64
    )
    return matrix.reshape(len(vectors), n_subvectors, subvector_dim).transpose(1, 0, 2)


def _build_segments(
    df: DataFrame, n_subvectors: int, subvector_dim: int, components_per_segment: int
) -> DataFrame:
    """Build one row per segment with its passthrough columns and block arrays, downcast to the smallest integer type."""

    def downcast_to_bytes(values: np.ndarray) -> list[bytes]:
        return [
            values.astype(
                np.min_scalar_type(min(values.min(), ~values.max(), -1))
            ).tobytes()
        ]

    def pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_to_tables(
            batches, max(components_per_segment // (n_subvectors * subvector_dim), 1)
        ):
            subspace_blocks = [
                Blocks.of(subvectors)
                for subvectors in _split_subvectors(
                    table["vector"], n_subvectors, subvector_dim
                )
            ]
            arrays = {
                name: downcast_to_bytes(
                    np.stack([getattr(blocks, name) for blocks in subspace_blocks])
                )
                for name in _ARRAY_COLUMNS
            }
            passthrough = pa.ListArray.from_arrays(
                [0, len(table)], table["kept"].combine_chunks()
            )
            yield pa.record_batch(
                {
                    "n_rows": pa.array([len(table)], pa.int32()),
                    **arrays,
                    "kept": passthrough,
                }
            )

    return df.mapInArrow(
        pack_segments,
        StructType.fromDDL(_SEGMENT_SCHEMA).add(
            "kept", ArrayType(df.schema["kept"].dataType)
        ),
    )


def _read_blocks(segment: pa.StructScalar, codebooks: np.ndarray) -> Iterator[Blocks]:
    n_subvectors, _, subvector_dim = codebooks.shape
    n_rows = segment["n_rows"].as_py()
    n_blocks = -(-n_rows // BLOCK_SIZE)
    shapes = {
        "order": (n_subvectors, n_rows),
        "points": (n_subvectors, n_blocks, BLOCK_SIZE, subvector_dim),
    }

    def read_array(name: str) -> np.ndarray:
        data = segment[name].as_buffer()
        shape = shapes.get(name, (n_subvectors, n_blocks, subvector_dim))
        return np.frombuffer(data, f"i{len(data) // np.prod(shape)}").reshape(shape)

    return map(Blocks, *map(read_array, _ARRAY_COLUMNS))


def _update_centroids(segments: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. Totals are aggregated as decimals to avoid overflow at any row count."""
    shape = (*codebooks.shape[:2], codebooks.shape[2] + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, object)
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            totals += np.stack(
                [
                    blocks.totals(codebook)
                    for blocks, codebook in zip(
                        _read_blocks(segment, codebooks), codebooks
                    )
                ]
            )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "cell": flat_indices,
                "total": pa.array(
                    totals.flat[flat_indices].tolist(), pa.decimal128(38)
                ),
            }
        )

    partial_totals = segments.drop("kept").mapInArrow(
        aggregate_partition, "cell bigint, total decimal(38, 0)"
    )
    totals = np.zeros(shape, object)
    for flat_index, total in partial_totals.groupBy("cell").sum("total").collect():
        totals.flat[flat_index] = int(total)
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks).astype(
        np.int64
    )


def _encode(segments: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            passthrough = segment["kept"].values
            codes = np.zeros((len(passthrough), len(codebooks)), np.uint8)
            errors = np.zeros(len(passthrough), np.int64)
            for subspace, (blocks, codebook) in enumerate(
                zip(_read_blocks(segment, codebooks), codebooks)
            ):
                codes[blocks.order, subspace], distances = blocks.nearest(
                    codebook, blocks.shortlists(codebook)
                )
                errors[blocks.order] += np.minimum(
                    distances, _INT64_MAX - errors[blocks.order]
                ).astype(np.int64)
            code_column = to_binary_column(
                codes.ravel(), np.arange(len(passthrough) + 1) * len(codebooks)
            )
            yield pa.record_batch(
                {"kept": passthrough, "code": code_column, "error": errors}
            )

    schema = StructType().add("kept", segments.schema["kept"].dataType.elementType)
    encoded = segments.mapInArrow(
        encode_partition, schema.add("code", "binary").add("error", "long")
    )
    return encoded.select("kept.*", "code", "error")
