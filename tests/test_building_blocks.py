"""Tests for skew-aware joins, running totals, connected components, workspace helpers and stored tables."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tests.support import to_sorted_rows
from tremorlake.operators import skew
from tremorlake.operators.components import connected_components
from tremorlake.operators.ordering import Ranges
from tremorlake.operators.skew import (
    tiled_join,
    probe_join,
    salted_join,
    split_by_bloom_filter,
)
from tremorlake.sources.stored import StoredTable, read_report, write_report
from tremorlake.sources.tables import create_local_table
from tremorlake.workspace import (
    RUNAWAY_ESTIMATE,
    estimate_size_bytes,
    materialize_and_count,
    new_scratch_path,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    facts = spark.range(900).selectExpr(
        "id", "CASE WHEN id < 300 THEN 1 WHEN id >= 500 THEN id % 40 END AS k"
    )
    lookup = spark.range(30).selectExpr("nullif(id % 20, 7) AS k", "id AS v")
    assert to_sorted_rows(
        salted_join(facts, lookup, ["k"], how, rows_per_salt=25)
    ) == to_sorted_rows(facts.join(lookup, "k", how))


def test_salted_join_supports_maps_variants_and_quoted_column_names(spark):
    complex_columns = [
        "array(map('n', id)) AS `a.b`",
        "parse_json(string(id)) AS `c``d`",
    ]
    facts = spark.range(60).selectExpr("id % 2 AS k", *complex_columns)
    lookup = spark.range(1).selectExpr("id AS k", "7 AS v")
    joined = salted_join(facts, lookup, ["k"], "inner", rows_per_salt=5)
    assert to_sorted_rows(joined.selectExpr("`a.b`[0].n", "int(`c``d`) AS m", "v")) == [
        (n, n, 7) for n in range(0, 60, 2)
    ]


def test_salted_join_distributes_hot_key_across_partitions(spark, many_partitions):
    facts = spark.range(4000).selectExpr("id", "id % 1 AS k")
    joined = salted_join(
        facts,
        spark.range(5).selectExpr("id AS k", "id AS v"),
        ["k"],
        "left",
        rows_per_salt=50,
    )
    partition_ids = [
        partition_id
        for partition_id, _ in to_sorted_rows(
            joined.selectExpr("spark_partition_id() AS task", "v")
        )
    ]
    assert np.bincount(partition_ids).max() < len(partition_ids) / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_probe_join_matches_plain_join_with_saturated_bloom_filter(
    spark, as_if_vast, monkeypatch, how
):
    monkeypatch.setattr(skew, "FILTER_WORDS", 4)
    batch = spark.range(300).selectExpr("id", "nullif(id % 50 * 30, 0) AS k")
    table = spark.range(1000).toDF("k")
    assert to_sorted_rows(probe_join(batch, table, ["k"], how)) == to_sorted_rows(
        batch.join(table, "k", how)
    )


def test_tiled_join_matches_plain_join(spark, as_if_vast):
    left = spark.range(300).selectExpr(
        "id DIV 2 AS x", "if(id < 100, 1, nullif(id % 40, 7)) AS k"
    )
    right = spark.range(200).selectExpr(
        "if(id < 120, id % 2, nullif(id % 50, 9)) AS k", "id AS y"
    )
    assert to_sorted_rows(tiled_join(left, right, ["k"])) == to_sorted_rows(
        left.join(right, "k")
    )
    assert tiled_join(left, right.filter("false"), ["k"]).isEmpty()


@pytest.mark.parametrize(("n_left", "n_right"), [(80, 80), (1, 4000), (4000, 1)])
def test_tiled_join_distributes_hot_key_on_either_side(
    spark, as_if_vast, n_left, n_right
):
    left = spark.range(n_left).selectExpr("id % 1 AS k", "id AS x")
    right = spark.range(n_right)
    joined = tiled_join(left, right.selectExpr("id % 1 AS k", "id AS y"), ["k"])
    partition_ids = [
        row[0]
        for row in to_sorted_rows(
            joined.selectExpr("spark_partition_id() AS task", "x", "y")
        )
    ]
    assert len(partition_ids) == n_left * n_right
    assert np.bincount(partition_ids).max() < len(partition_ids) / 3


def test_bloom_filter_split_preserves_rows_and_separates_most_non_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "FILTER_WORDS", 20)
    splits = split_by_bloom_filter(
        spark.range(2000),
        xxhash64("id"),
        spark.range(0, 2000, 20).toDF("k"),
        xxhash64("k"),
    )
    candidate_ids, unmatched_ids = (
        [row_id for (row_id,) in to_sorted_rows(split)] for split in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(2000))
    assert set(range(0, 2000, 20)) <= set(candidate_ids)
    assert len(candidate_ids) < 200


def test_running_total_matches_window_sum_per_group(spark, many_partitions):
    df = spark.range(500).selectExpr(
        "id % 3 AS g", "id * 37 % 500 AS position", "id % 7 AS w"
    )
    expected = df.selectExpr(
        "*", "sum(w) OVER (PARTITION BY g ORDER BY position) AS total"
    )
    actual = Ranges.of(df, ["position"], "w", ["g"]).running_total("total")
    assert to_sorted_rows(actual, *expected.columns) == to_sorted_rows(expected)


@pytest.mark.parametrize("links_per_task", [20, 1000])
def test_connected_components_handles_long_chains_and_hubs(spark, links_per_task):
    chain = np.random.default_rng(1).permutation(120).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(501, 540)),
        (900, 901),
        (901, 900),
        (950, 950),
    ]
    nodes_by_component = {}
    for node, component in to_sorted_rows(
        connected_components(
            create_local_table(spark, edges, "a long, b long"), links_per_task
        )
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(120)),
        list(range(500, 540)),
        [900, 901],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(100)
    for _ in range(12):
        df, n_rows = materialize_and_count(df.join(df, "id"))
        assert n_rows == 100 and estimate_size_bytes(df) <= RUNAWAY_ESTIMATE


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


@pytest.fixture
def stored(spark, tmp_path) -> StoredTable:
    seed = create_local_table(spark, [(1, "seed"), (2, "seed")], "k int, v string")
    return StoredTable(spark, str(tmp_path / "table"), "k int, v string", ["k"], seed)


def test_stored_table_applies_commits_in_order(spark, stored):
    stored.append_missing(
        create_local_table(spark, [(2, "ignored"), (3, "added")], stored.schema)
    )
    snapshot = stored.read()
    stored.upsert(
        create_local_table(spark, [(1, "first"), (3, "first")], stored.schema)
    )
    stored.upsert(create_local_table(spark, [(3, "second"), (4, None)], stored.schema))
    expected = [(1, "first"), (2, "seed"), (3, "second"), (4, None)]
    assert to_sorted_rows(stored.read()) == expected
    assert to_sorted_rows(snapshot) == [(1, "seed"), (2, "seed"), (3, "added")]

    stored.merge_small_commits(allowed=2)
    assert to_sorted_rows(stored.read()) == expected
    assert {Path(file).parent.name for file in stored.read().inputFiles()} == {
        "commit=00000004-merged"
    }

    stored.compact()
    assert to_sorted_rows(stored.read()) == expected
    assert len({Path(file).parent for file in stored.read().inputFiles()}) == 1


def test_merge_small_commits_does_not_rewrite_bulk_load(spark, stored):
    stored.upsert(create_local_table(spark, [(1, "changed")], stored.schema))
    stored.load_missing(
        create_local_table(
            spark, [(1, "ignored"), (3, "loaded"), (4, "loaded")], stored.schema
        )
    )
    stored.upsert(create_local_table(spark, [(3, "changed")], stored.schema))
    stored.merge_small_commits(allowed=1)
    assert to_sorted_rows(stored.read()) == [
        (1, "changed"),
        (2, "seed"),
        (3, "changed"),
        (4, "loaded"),
    ]
    assert to_sorted_rows(read_report(spark, stored.location), "k") == [(1,), (3,)]


def test_incomplete_commit_is_ignored_and_does_not_block_next_write(spark, stored):
    writer = create_local_table(spark, [(1, "lost")], stored.schema).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(f"{stored.location}/commit=00000001-full")
    assert not stored.exists()
    stored.upsert(create_local_table(spark, [(2, "kept")], stored.schema))
    assert to_sorted_rows(stored.read()) == [(1, "seed"), (2, "kept")]


def test_write_report_replaces_previous_report(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_report(spark, str(tmp_path))
    write_report(spark.range(3), str(tmp_path))
    write_report(spark.range(1), str(tmp_path))
    assert to_sorted_rows(read_report(spark, str(tmp_path))) == [(0,)]
