"""Size-balanced sharding that co-locates identical texts, using largest differencing (Karmarkar and Karp, 1982).

Each group of identical texts starts as a partial partition with one non-empty part. The two partial partitions with the
largest spread are merged, pairing the largest part of one with the smallest of the other, until only one remains.

Each task does this for a bounded batch of groups. Groups too large to balance within a batch are assigned first, using
the same method. Batches then run in waves of decreasing size, each taking its share of the load assigned so far as an
extra partial partition. The final wave is a single batch, which balances against the totals of all the others.
"""

import heapq
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    expr,
    length,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from tremorlake.llm.frames import materialize, materialize_and_count, text_or_empty
from tremorlake.operators.ordering import Ranges
from tremorlake.operators.skew import join_lookup, get_shuffle_partitions

GROUPS_PER_TASK = 20_000
# Size of the length prefix stored before each text.
HEADER_BYTES = 8

_WAVE_RATIO = 64
# The last key is a tiebreaker, so any number of duplicate rows can be split across range partitions.
_SLOT_ORDER = ["doc_id", "size", "text_crc32", "copy"]


def assign_shards(
    docs: DataFrame, n_shards: int = 24, groups_per_task: int = GROUPS_PER_TASK
) -> DataFrame:
    """Return the shard manifest: ``(doc_id, size, text_crc32, shard, slot)`` for each row.

    ``size`` is the text's UTF-8 byte length plus a header. Slots are numbered from 0 within each shard, ordered by id.
    Null text is treated as empty. Duplicate rows share a shard but get distinct slots, and ids may be null. Ties between
    groups are broken by text digest, so the result is independent of input partitioning. Even very long texts are read
    only once, to compute the digest. Empty input returns no rows.
    """
    sharded = _with_shard_assignments(
        materialize(_records(docs).drop("row"), "records"), n_shards, groups_per_task
    )
    numbered = Ranges.of(sharded, _SLOT_ORDER, by=["shard"]).running_total("number")
    return numbered.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "number - 1 AS slot"
    )


def write_shards(
    docs: DataFrame,
    location: str,
    n_shards: int = 24,
    groups_per_task: int = GROUPS_PER_TASK,
) -> DataFrame:
    """Write the rows as Parquet to ``location/shard=<n>`` and return ``(shard, n_docs, size)`` per non-empty shard.

    Assignments match ``assign_shards``. Multiple tasks write each shard; reading its files in name order yields rows in
    slot order. All columns are preserved, but an existing ``shard`` column is replaced. ``location`` must not exist.
    """
    sharded = _with_shard_assignments(
        _records(docs.drop("shard")), n_shards, groups_per_task
    )
    ordered = sharded.repartitionByRange("shard", *_SLOT_ORDER).sortWithinPartitions(
        "shard", *_SLOT_ORDER
    )
    ordered.select("row.*", "shard").write.partitionBy("shard").parquet(location)
    return sharded.groupBy("shard").agg(
        count("*").alias("n_docs"), F.sum("size").alias("size")
    )


def largest_differencing(loads: np.ndarray, base_loads: np.ndarray) -> np.ndarray:
    """Return the part index assigned to each load, given the parts' existing totals in ``base_loads``."""
    n_parts, n_loads = len(base_loads), len(loads)
    # A partial partition is a list of (total, representative) pairs, one per part, in descending order of total.
    initial = sorted(
        zip(base_loads.tolist(), range(n_loads, n_loads + n_parts)), reverse=True
    )
    heap = [(-load, idx, [(load, idx)]) for idx, load in enumerate(loads.tolist())]
    heap.append((initial[-1][0] - initial[0][0], n_loads, initial))
    heapq.heapify(heap)
    parent = np.arange(n_loads + n_parts)
    while len(heap) > 1:
        (_, idx, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        n_overlap = max(len(left) + len(right) - n_parts, 0)
        parts = left[: len(left) - n_overlap] + right[: len(right) - n_overlap]
        for (left_total, left_root), (right_total, right_root) in zip(
            left[len(left) - n_overlap :], right[::-1]
        ):
            parent[min(left_root, right_root)] = root = max(left_root, right_root)
            parts.append((left_total + right_total, root))
        parts.sort(reverse=True)
        min_total = parts[-1][0] if len(parts) == n_parts else 0
        heapq.heappush(heap, (min_total - parts[0][0], idx, parts))
    while (parent[:n_loads] < n_loads).any():
        parent = parent[parent]
    return parent[:n_loads] - n_loads


def _records(docs: DataFrame) -> DataFrame:
    """Return each ``row`` as a struct, with its id and the size, checksum and digest of its text."""
    text = text_or_empty(docs).cast("binary")
    return docs.select(
        struct("*").alias("row"),
        col("doc_id").cast("bigint"),
        (length(text).cast("bigint") + HEADER_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(sha2(text, 256)).alias("digest"),
    )


def _with_shard_assignments(
    records: DataFrame, n_shards: int, groups_per_task: int
) -> DataFrame:
    """Add ``shard`` and a unique ``copy`` id to each record, and materialize the result."""
    groups, n_groups = materialize_and_count(
        records.groupBy("digest").agg(F.sum("size").alias("load")), "groups"
    )
    assigned, _ = materialize_and_count(
        _assign_groups(groups, n_shards, max(groups_per_task, 8 * n_shards)), "placed"
    )
    sharded = join_lookup(
        records, assigned.drop("load"), ["digest"], "inner", n_lookup_rows=n_groups
    )
    return materialize(
        sharded.drop("digest").withColumn("copy", monotonically_increasing_id()),
        "sharded",
    )


def _assign_groups(groups: DataFrame, n_shards: int, groups_per_task: int) -> DataFrame:
    """Assign a ``shard`` to each ``(digest, load)`` group."""
    n_groups, total_load, max_load = groups.agg(
        count("*"), F.sum("load"), F.max("load")
    ).first()
    n_batches = max(math.ceil(n_groups / groups_per_task), 1)
    shard_loads, assignments = np.zeros(n_shards), []

    def record_wave(wave: DataFrame) -> None:
        assignments.append(materialize_and_count(wave, "wave")[0])
        for shard, load in assignments[-1].groupBy("shard").sum("load").collect():
            shard_loads[shard] += load

    if n_batches > 1 and max_load > (
        threshold := total_load / n_batches / n_shards / 2
    ):
        record_wave(
            _assign_groups(
                groups.filter(col("load") > threshold), n_shards, groups_per_task
            )
        )
        groups = groups.filter(col("load") <= threshold)
    pending = groups.withColumn("batch", expr(f"pmod(xxhash64(digest), {n_batches})"))
    while n_batches > 1:
        n_deferred = math.ceil(n_batches / _WAVE_RATIO)
        record_wave(
            _assign_batches(
                pending.filter(col("batch") >= n_deferred), shard_loads / n_batches
            )
        )
        pending = pending.filter(col("batch") < n_deferred)
        n_batches = n_deferred
    return reduce(
        DataFrame.unionByName, assignments, _assign_batches(pending, shard_loads)
    )


def _assign_batches(groups: DataFrame, base_loads: np.ndarray) -> DataFrame:
    def assign_batch(key: tuple, batch: pa.Table) -> pa.Table:
        # Rotate the tie-breaking order per batch so that small imbalances do not accumulate on the same shards.
        shift = key[0].as_py() % len(base_loads)
        batch = batch.select(["digest", "load"]).sort_by("digest")
        shards = (
            largest_differencing(batch["load"].to_numpy(), np.roll(base_loads, -shift))
            + shift
        ) % len(base_loads)
        return batch.append_column("shard", pa.array(shards, pa.int32()))

    batches = groups.repartition(get_shuffle_partitions(groups), "batch").groupBy(
        "batch"
    )
    return batches.applyInArrow(assign_batch, "digest binary, load bigint, shard int")
