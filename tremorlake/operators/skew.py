"""Join and partitioning utilities for skewed keys, small lookup tables and small files."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    desc,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tremorlake.workspace import estimate_size_bytes, materialize

# Assumes narrow rows of a few numeric columns, totalling at most tens of megabytes in memory.
MAX_BROADCAST_ROWS = 500_000
FILTER_WORDS = 2_000_000
ONE_TASK_BYTES = 64 * 2**20
ROWS_PER_SALT = 200_000
MAX_HOT_KEYS = 100_000


def parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and the default parallelism.

    Passing this count explicitly stops Spark from coalescing partitions that are small but expensive to process.
    """
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), parallelism(df)
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs have enough splits."""
    return (
        df.repartition(parallelism(df), *keys)
        if estimate_size_bytes(df) <= ONE_TASK_BYTES
        else df
    )


def can_broadcast(n_rows: int) -> bool:
    """Return whether a narrow table with ``n_rows`` rows is small enough to broadcast."""
    return n_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count allows; otherwise return it unchanged."""
    return broadcast(df) if can_broadcast(n_rows) else df


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    growth: int = 1,
    n_lookup_rows: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join that handles skew on any key of ``facts``, including null.

    Hot keys are salted unless the lookup is small enough for Spark to broadcast or the joined facts fit in a single
    task. ``growth`` is the factor by which the join expands each fact row. For a narrow lookup, pass its row count as
    ``n_lookup_rows`` to broadcast it when it is within the row limit.
    """
    if n_lookup_rows is not None and can_broadcast(n_lookup_rows):
        return facts.join(broadcast(lookup), list(keys), how)
    broadcast_threshold = (
        facts.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if (
        estimate_size_bytes(facts) * growth <= ONE_TASK_BYTES
        or estimate_size_bytes(lookup) <= broadcast_threshold
    ):
        return facts.join(lookup, list(keys), how)
    return salted_join(facts, lookup, keys, how, max_facts_per_salt(growth))


def max_facts_per_salt(growth: int) -> int:
    """Return the maximum fact rows per salt bucket when a join expands each row by a factor of ``growth``."""
    return max(ROWS_PER_SALT // growth, 1)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_salt: int,
) -> DataFrame:
    """Join with each hot key split into salt buckets of about ``rows_per_salt`` fact rows."""
    salted_facts, salted_lookup = add_salt(
        facts, lookup, keys, find_hot_keys(facts, keys, rows_per_salt)
    )
    return salted_facts.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def find_hot_keys(
    facts: DataFrame, keys: Sequence[str], rows_per_salt: int | None = None
) -> DataFrame:
    """Return the hash and salt bucket count of each key that has too many rows for one task.

    Only the top ``MAX_HOT_KEYS`` are returned, to bound the broadcast size. Any omitted key accounts for less than
    1/100,000 of the rows.
    """
    return broadcast(
        facts.groupBy(xxhash64(*keys).alias("_key_hash"))
        .agg(expr(f"ceil(count(*) / {rows_per_salt or ROWS_PER_SALT}) AS _pieces"))
        .filter("_pieces > 1")
        .orderBy(desc("_pieces"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )


def add_salt(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column that buckets each hot key's fact rows, and replicate its lookup rows to every bucket.

    A fact row's salt is a hash of its values, so partitioning is deterministic across task retries.
    """

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_bucket_counts = df.join(
            hot_keys, expr(f"xxhash64({', '.join(keys)}) = _key_hash"), "left"
        )
        return with_bucket_counts.selectExpr("*", f"{salt_expr} AS _salt").drop(
            "_key_hash", "_pieces"
        )

    return (
        with_salt(facts, f"pmod({_row_hash(facts)}, coalesce(_pieces, 1))"),
        with_salt(lookup, "explode(sequence(0L, coalesce(_pieces, 1) - 1))"),
    )


def _row_hash(df: DataFrame) -> str:
    """Return SQL that hashes a row. Spark cannot hash maps or variants, so rows containing them are cast to string."""
    has_unhashable_column = any(
        "map<" in dtype or "variant" in dtype for _, dtype in df.dtypes
    )
    return "xxhash64(string(struct(*)))" if has_unhashable_column else "xxhash64(*)"


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join where skew on both sides can make the output far larger than the input.

    Each side of a hot key is split into blocks, and each pair of left and right blocks forms a tile of about
    ``ROWS_PER_SALT`` output rows. Both inputs are scanned twice: once to count keys and once to join. Only the hottest
    keys are tiled, with the same cap as ``find_hot_keys``.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    block_size = math.isqrt(ROWS_PER_SALT)
    hot_keys = broadcast(
        left.selectExpr(f"{key_hash} AS _key_hash", "1 AS on_left", "0 AS on_right")
        .union(right.selectExpr(key_hash, "0", "1"))
        .groupBy("_key_hash")
        .agg(
            expr(
                f"ceil(sum(on_left) * least(sum(on_right), {block_size}) / {ROWS_PER_SALT}) AS _n_left"
            ),
            expr(
                f"ceil(sum(on_right) * least(sum(on_left), {block_size}) / {ROWS_PER_SALT}) AS _n_right"
            ),
        )
        .filter("_n_left * _n_right > 1")
        .orderBy(expr("_n_left * _n_right").desc(), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(hot_keys, expr(f"{key_hash} = _key_hash"), "left").selectExpr(
            "* EXCEPT (_key_hash, _n_left, _n_right)",
            f"pmod({_row_hash(df)}, coalesce(_n_{side}, 1)) AS _{side}_block",
            f"explode(sequence(0L, coalesce(_n_{other_side}, 1) - 1)) AS _{other_side}_block",
        )

    tile_keys = [*keys, "_left_block", "_right_block"]
    tiled_left = assign_tiles(left, "left", "right").repartition(
        get_shuffle_partitions(left), *tile_keys
    )
    return tiled_left.join(assign_tiles(right, "right", "left"), tile_keys).drop(
        "_left_block", "_right_block"
    )


def probe_join(
    batch: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join of a typically small batch to a potentially very large table.

    Spark cannot broadcast the preserved side of a join, so it would shuffle the entire table. To avoid that, a large
    table is pre-filtered with a Bloom filter of the batch's keys.
    """
    if estimate_size_bytes(table) > ONE_TASK_BYTES:
        batch = materialize(batch)
        table, _ = split_by_bloom_filter(table, xxhash64(*keys), batch, xxhash64(*keys))
    return batch.join(table, list(keys), how)


def split_by_bloom_filter(
    probe_df: DataFrame, probe_hash: Column, build_df: DataFrame, build_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` by 64-bit hash into possible matches and definite non-matches, without shuffling it.

    Broadcasts a Bloom filter of the hashes in ``build_df``. The filter has at most ``FILTER_WORDS`` rows and a false
    positive rate of about 1% at ten million distinct hashes.
    """

    def build_bitmask(key_hash: Column) -> Column:
        one = lit(1).cast("bigint")
        bit_positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (40, 46, 52, 58)
        )
        return reduce(
            lambda mask, bit: mask.bitwiseOR(bit),
            (call_function("shiftleft", one, pos) for pos in bit_positions),
        )

    by_word = build_df.groupBy(pmod(build_hash, FILTER_WORDS).alias("_word"))
    bloom_filter = broadcast(
        by_word.agg(bit_or(build_bitmask(build_hash)).alias("_bits"))
    )
    word_matches = pmod(probe_hash, FILTER_WORDS) == bloom_filter["_word"]
    might_contain = word_matches & (
        build_bitmask(probe_hash).bitwiseAND(bitwise_not(bloom_filter["_bits"])) == 0
    )
    return probe_df.join(bloom_filter, might_contain, "left_semi"), probe_df.join(
        bloom_filter, might_contain, "left_anti"
    )
