"""Test the largest differencing method (Karmarkar-Karp) on known cases, and check sharding invariants."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_documents_df, normalize_rows, with_edge_case_rows
from tremorlake.llm.sharding import assign_shards, largest_differencing, write_shards


def reference_karmarkar_karp(weights, n_partitions):
    partials = [[weight] + [0] * (n_partitions - 1) for weight in weights]
    while len(partials) > 1:
        partials.sort(key=lambda totals: totals[0] - totals[-1])
        partials.append(
            sorted(
                (a + b for a, b in zip(partials.pop(), reversed(partials.pop()))),
                reverse=True,
            )
        )
    return sorted(partials[0])


def get_shard_sizes(manifest):
    shard_sizes = Counter()
    for row in manifest:
        shard_sizes[row.shard] += row.size
    return sorted(shard_sizes.values())


@pytest.mark.parametrize(("n_parts", "totals"), [(2, [14, 16]), (3, [8, 11, 11])])
def test_largest_differencing_matches_textbook_example(n_parts, totals):
    weights = np.array([8, 7, 6, 5, 4])
    assert (
        sorted(np.bincount(largest_differencing(weights, np.zeros(n_parts)), weights))
        == totals
    )


@pytest.mark.parametrize(("n_loads", "n_parts"), [(3, 5), (40, 1), (200, 7), (500, 24)])
def test_partition_totals_match_reference(n_loads, n_parts):
    weights = np.random.default_rng(n_loads).integers(1, 10**12, n_loads)
    assignments = largest_differencing(weights, np.zeros(n_parts))
    assert sorted(
        np.bincount(assignments, weights, n_parts)
    ) == reference_karmarkar_karp(weights.tolist(), n_parts)


def test_assigns_contiguous_slots_and_colocates_duplicates(spark):
    rows = with_edge_case_rows([f"text é{i % 40}" * (i % 40) for i in range(100)])
    manifest = assign_shards(make_documents_df(spark, rows), 4).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded]
    assert normalize_rows(row[:3] for row in manifest) == normalize_rows(expected)
    assert len({(row.text_crc32, row.shard) for row in manifest}) == len(
        {text for _, text in encoded}
    )
    slots_by_shard = defaultdict(list)
    for row in manifest:
        slots_by_shard[row.shard].append(row.slot)
    assert slots_by_shard.keys() == {0, 1, 2, 3} and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert normalize_rows(
        assign_shards(make_documents_df(spark, rows[::-1]).repartition(7), 4)
    ) == normalize_rows(manifest)


@pytest.mark.parametrize("n_copies", [600, 3000])
def test_batched_assignment_balances_shards_with_skewed_groups(
    spark, as_if_vast, n_copies
):
    rng = random.Random(1)
    texts = [f"{i}" + "x" * rng.randint(0, 200) for i in range(6000)] + [
        "hot" * 33
    ] * n_copies
    manifest = assign_shards(
        make_documents_df(spark, list(enumerate([*texts, "y" * 50_000]))), 6, 200
    ).collect()
    shard_sizes = get_shard_sizes(manifest)
    hot_key_size = 107 * n_copies
    if hot_key_size > sum(shard_sizes) / 6:
        assert shard_sizes.pop() == hot_key_size
    assert shard_sizes[-1] - shard_sizes[0] < 0.003 * shard_sizes[0]


def test_batch_remainders_are_balanced_across_shards(spark):
    docs_df = spark.range(24_000).selectExpr("id AS doc_id", "lpad(id, 6, '0') AS text")
    assert (
        get_shard_sizes(assign_shards(docs_df, 24, 200).collect()) == [14 * 1000] * 24
    )


def test_slot_numbering_for_duplicates_is_distributed_across_partitions(
    spark, many_partitions
):
    manifest_df = assign_shards(
        make_documents_df(spark, [(None, "the same")] * 2000), 2
    )
    slots, partition_ids = zip(
        *manifest_df.selectExpr("slot", "spark_partition_id()").collect()
    )
    assert (
        sorted(slots) == list(range(2000))
        and max(Counter(partition_ids).values()) < 1000
    )


def test_written_shards_contain_all_rows_in_manifest_order(spark, as_if_vast, tmp_path):
    docs_df = make_documents_df(
        spark, with_edge_case_rows([f"text {i % 70}" for i in range(200)])
    )
    shard_stats = write_shards(docs_df, str(tmp_path / "shards"), 3).collect()
    manifest = assign_shards(docs_df, 3).orderBy("slot").collect()
    columns = docs_df.drop("shard").columns
    for shard, n_docs, size in shard_stats:
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        written_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        manifest_rows = [row for row in manifest if row.shard == shard]
        checksums = [
            (row["doc_id"], zlib.crc32((row["text"] or "").encode()))
            for row in written_rows
        ]
        assert checksums == [(row.doc_id, row.text_crc32) for row in manifest_rows]
        assert (n_docs, size) == (
            len(manifest_rows),
            sum(row.size for row in manifest_rows),
        )
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert len(output_df.inputFiles()) > len(shard_stats) == 3
    assert normalize_rows(output_df.select(columns)) == normalize_rows(
        docs_df.select(columns)
    )


def test_handles_empty_input(spark, tmp_path):
    assert assign_shards(make_documents_df(spark, [])).collect() == []
    assert (
        write_shards(make_documents_df(spark, []), str(tmp_path / "shards")).collect()
        == []
    )
