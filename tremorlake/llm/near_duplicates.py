"""Cluster near-duplicate documents using DartMinHash LSH candidates verified by exact weighted Jaccard similarity.

Buckets are never exploded into all their pairs. Identical texts are deduplicated first. Each bucket member is then
compared with the bucket's most central member, which resolves a group of near duplicates in one comparison per member.
The remaining pairs are compared only if a bucket still spans several classes and its members overlap enough with other
classes to possibly match. Those comparisons run in bounded-size tiles that emit a spanning forest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    expr,
    first,
    monotonically_increasing_id,
)

from tremorlake.llm.arrays import (
    CHUNK_BYTES,
    sizes_to_offsets,
    iter_group_chunks,
    mix64,
    iter_row_chunks,
    find_runs,
    iter_text_chunks,
)
from tremorlake.llm.dart_minhash import WeightedSets, signatures
from tremorlake.llm.frames import (
    doc_key,
    join_findings,
    select_keyed_texts,
    materialize_and_count,
    materialize_in_small_batches,
)
from tremorlake.operators.components import connected_components, find_local_components
from tremorlake.operators.skew import (
    broadcast_if_small,
    join_lookup,
    get_shuffle_partitions,
    probe_join,
    repartition_if_small,
)

TILE_SIDE_TEXTS = 256
TILE_SIDE_SHINGLES = 2**17
_UNITS_PER_PRODUCT = 4096
# Even for the shortest text, the DartMinHash darts use about as much memory as the shingles of a text of this size.
_BYTES_PER_SIGNATURE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching and LSH settings. With the defaults, a pair at the threshold shares a band with 99.995% probability."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 5


def find_near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, is_representative)`` per row. ``class_id`` is the class's smallest ID.

    Two texts match if the weighted Jaccard similarity of their shingle counts meets the threshold, ignoring case and
    punctuation. A class is a connected component of matches. A text shorter than a shingle counts as one shingle.
    Wordless texts match only if identical, and null is treated as empty. Duplicate rows get the same result. A null ID
    represents a class only if the class has no other ID. Each text is shingled by a single task, however long it is.
    Empty input returns no rows.
    """
    return _assign_classes(docs, config).selectExpr(
        "doc.doc_id",
        "representative.doc_id AS class_id",
        "class_size",
        "doc = representative AS is_representative",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one representative row per near-duplicate class, preserving all columns."""
    duplicates, n_duplicates = materialize_and_count(
        _assign_classes(docs, config)
        .filter("class_size > 1")
        .groupBy("doc", expr("doc = representative AS stays"))
        .count()
        .filter("NOT stays OR count > 1"),
        "duplicates",
    )

    def filter_docs(keys: DataFrame, how: str) -> DataFrame:
        return join_findings(docs, doc_key(docs), keys, n_duplicates, how)

    deduped_representatives = filter_docs(
        duplicates.filter("stays"), "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return filter_docs(duplicates, "left_anti").union(deduped_representatives)


def _assign_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(doc, representative, class_size)`` for each row.

    All rows with identical text map to a single graph *node*.
    """
    texts = select_keyed_texts(docs)
    sketch_udf = arrow_udf(
        lambda column: _compute_sketches(column, config),
        "weight double, buckets array<bigint>",
    )
    sketches = texts.select(
        "doc",
        expr("unhex(sha2(text, 256)) AS digest"),
        sketch_udf("text").alias("sketch"),
        monotonically_increasing_id().alias("node"),
    )
    sketches = materialize_in_small_batches(sketches, "signatures")
    nodes = sketches.groupBy("digest").agg(
        expr("min(struct(doc.doc_id IS NULL AS nameless, doc)) AS first"),
        count("*").alias("n_rows"),
        *(first(name).alias(name) for name in ("node", "sketch")),
    )
    nodes, _ = materialize_and_count(nodes, "texts")
    labels, n_labels = _label_components(nodes, texts, config)
    labelled = nodes.drop("sketch").join(
        broadcast_if_small(labels, n_labels), "node", "left"
    )
    labelled = labelled.filter("component IS NOT NULL OR n_rows > 1").withColumn(
        "component", _component_or_node()
    )
    labelled, n_labelled = materialize_and_count(labelled, "linked")
    classes = labelled.groupBy("component").agg(
        F.min("first")["doc"].alias("chosen"), F.sum("n_rows").alias("size")
    )
    class_by_digest = join_lookup(
        labelled.select("digest", "component"),
        classes,
        ["component"],
        n_lookup_rows=n_labelled,
    )
    return join_lookup(
        sketches.select("doc", "digest"),
        class_by_digest,
        ["digest"],
        n_lookup_rows=n_labelled,
    ).selectExpr(
        "doc",
        "coalesce(chosen, doc) AS representative",
        "coalesce(size, 1) AS class_size",
    )


def _compute_sketches(texts: pa.Array, config: SimilarityConfig) -> pa.Array:
    """Compute each text's total shingle ``weight`` and its LSH ``buckets``, one per signature band."""

    def sketch_chunk(chunk: pa.Array) -> pa.Array:
        shingle_sets = WeightedSets.of_shingles(chunk, config.shingle_words)
        non_empty = shingle_sets.totals > 0
        bands = signatures(shingle_sets, config.bands * config.rows_per_band)[
            non_empty
        ].reshape(-1, config.rows_per_band)
        buckets = pa.ListArray.from_arrays(
            sizes_to_offsets(non_empty * config.bands),
            mix64(bands).sum(axis=1).view(np.int64),
        )
        return pa.StructArray.from_arrays(
            [pa.array(shingle_sets.totals, pa.float64()), buckets],
            ["weight", "buckets"],
        )

    return pa.concat_arrays(
        [
            sketch_chunk(chunk)
            for chunk in iter_text_chunks(texts, CHUNK_BYTES // 8, _BYTES_PER_SIGNATURE)
        ]
    )


def _component_or_node() -> Column:
    return coalesce("component", "node")


def _label_components(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Return ``(node, component)`` for nodes that share a bucket with another node, along with the row count."""
    # A node's load is the fraction of one tile side's capacity that its text uses.
    load_expr = f"greatest(1 / {TILE_SIDE_TEXTS}, least(sketch.weight / {TILE_SIDE_SHINGLES}, 1)) AS load"
    node_buckets = nodes.selectExpr(
        "node", "sketch.weight", load_expr, "explode(sketch.buckets) AS bucket"
    )
    bucket_stats = node_buckets.groupBy("bucket").agg(
        count("*").alias("size"), F.sum("load").alias("bucket_load")
    )
    bucket_stats, n_buckets = materialize_and_count(
        bucket_stats.filter("size > 1"), "buckets"
    )
    reach_expr = "struct(sum(size) OVER (PARTITION BY node) AS size, sum(bucket_load) OVER (PARTITION BY node) AS load)"
    members = join_lookup(
        node_buckets, bucket_stats, ["bucket"], "inner", n_lookup_rows=n_buckets
    )
    members, n_members = materialize_and_count(
        members.selectExpr(*node_buckets.columns, f"{reach_expr} AS reach"), "members"
    )
    candidates = nodes.select("node", "first.doc").join(
        broadcast_if_small(members, n_members), "node", "left_semi"
    )
    texts = (
        probe_join(candidates, texts, ["doc"], "inner")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    texts, n_texts = materialize_and_count(texts, "candidates")

    components = connected_components(
        _links_within(_build_star_buckets(members, n_buckets), texts, config)
    )
    labels = texts.select("node").join(
        broadcast_if_small(components, n_texts), "node", "left"
    )
    labels = labels.withColumn("component", _component_or_node())
    members = members.join(broadcast_if_small(labels, n_texts), "node")
    unresolved, n_unresolved = materialize_and_count(
        _find_unresolved_buckets(members, n_buckets), "undecided"
    )
    if n_unresolved:
        unresolved_texts = texts.join(
            broadcast_if_small(
                unresolved.select("node", "component").distinct(), n_unresolved
            ),
            "node",
        )
        private_weights, n_private = materialize_and_count(
            _compute_private_weights(repartition_if_small(unresolved_texts), config),
            "private",
        )
        eligible = unresolved.join(
            broadcast_if_small(private_weights, n_private), "node", "left"
        ).fillna(0, ["private"])
        # Prune by a Jaccard upper bound: at best, a match shares all of the node's non-private weight and has only as
        # much extra as it needs to reach the bucket's minimum weight.
        eligible = eligible.filter(
            f"(weight - private) / greatest(weight, lightest + private) >= {config.threshold}D"
        )
        unresolved, n_unresolved = materialize_and_count(
            _find_unresolved_buckets(eligible, n_buckets), "remaining"
        )
    if n_unresolved:
        merged = connected_components(_links_within(unresolved, texts, config)).toDF(
            "component", "merged"
        )
        labels = join_lookup(labels, merged, ["component"], n_lookup_rows=n_unresolved)
        labels = labels.selectExpr("node", "coalesce(merged, component) AS component")
    return labels, n_texts


def _build_star_buckets(members: DataFrame, n_buckets: int) -> DataFrame:
    """Merge buckets by leader (most central member), with the leader on the left and all other members on the right."""
    leaders = members.groupBy("bucket").agg(
        expr("max(struct(reach.size, node, reach.load)) AS leader")
    )
    stars = join_lookup(members, leaders, ["bucket"], "inner", n_lookup_rows=n_buckets)
    stars = stars.selectExpr(
        "leader.node AS bucket", "node", "1 AS n_left", "ceil(leader.load) AS n_right"
    ).distinct()
    return stars.selectExpr(
        "*",
        "node AS component",
        "node = bucket AS is_left",
        "node != bucket AS is_right",
    )


def _find_unresolved_buckets(members: DataFrame, n_buckets: int) -> DataFrame:
    """Return the members of buckets that span multiple components.

    All members go on the right side of the comparison. Those outside the largest component also go on the left.
    """
    members = members.select("bucket", "node", "component", "load", "weight")
    agg_exprs = [
        "max(struct(load, component)).component AS largest",
        "ceil(sum(load)) AS n_right",
    ]
    buckets = (
        members.groupBy("bucket", "component")
        .agg(F.sum("load").alias("load"), F.min("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            *map(
                expr,
                [
                    *agg_exprs,
                    "ceil(sum(load) - max(load)) AS n_left",
                    "min(weight) AS lightest",
                ],
            )
        )
        .filter("n_left > 0")
    )
    joined = join_lookup(members, buckets, ["bucket"], "inner", n_lookup_rows=n_buckets)
    return joined.selectExpr(
        "* EXCEPT (largest)", "component != largest AS is_left", "true AS is_right"
    )


def _compute_private_weights(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute a lower bound on each node's ``private`` weight, from shingles that occur in no other component.

    This is used to prune unrelated texts that share boilerplate, and heavily edited copies on the fringe of a large
    class. Each shingle is attributed only to its minimum and maximum node IDs, which avoids collecting a list of nodes.
    """

    def explode_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_row_chunks(batches, "text"):
            row_idx, units = WeightedSets.of_shingles(
                chunk["text"], config.shingle_words
            ).units()
            yield chunk.select(["node", "component"]).take(row_idx).append_column(
                "unit", pa.array(units)
            )

    return (
        texts.mapInArrow(explode_units, "node bigint, component bigint, unit bigint")
        .groupBy("unit")
        .agg(
            *map(
                expr,
                [
                    "min(component) = max(component) AS in_one",
                    "min(node) AS first",
                    "max(node) AS last",
                ],
            )
        )
        .filter("in_one")
        .selectExpr(
            "explode(if(first = last, array(first), array(first, last))) AS node"
        )
        .groupBy("node")
        .agg(count("*").alias("private"))
    )


def _links_within(
    buckets: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each bucket's left nodes with its right nodes and return ``(a, b)`` edges between matching components.

    The two sides are hash-partitioned into ``n_left`` and ``n_right`` blocks. Each left-right block pair forms a tile.
    """

    def build_tiles_expr(side: str, other_side: str) -> str:
        block_expr = f"pmod(xxhash64(node), n_{side})"
        tile_expr = (
            f"xxhash64(bucket, {block_expr}, block)"
            if side == "left"
            else f"xxhash64(bucket, block, {block_expr})"
        )
        struct_expr = f"struct({tile_expr} AS tile, {side == 'left'} AS on_left)"
        return f"if(is_{side}, transform(sequence(0L, n_{other_side} - 1), block -> {struct_expr}), array())"

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_group_chunks(batches, "tile", "text", CHUNK_BYTES):
            yield pa.record_batch(
                list(find_local_components(_find_chunk_edges(chunk, config))),
                names=["a", "b"],
            )

    tiles_expr = f"inline(concat({build_tiles_expr('left', 'right')}, {build_tiles_expr('right', 'left')}))"
    tile_rows = buckets.join(texts, "node").selectExpr(tiles_expr, "component", "text")
    partitioned = tile_rows.repartition(
        get_shuffle_partitions(tile_rows), "tile"
    ).sortWithinPartitions("tile")
    return partitioned.mapInArrow(compare_tiles, "a bigint, b bigint")


def _find_chunk_edges(chunk: pa.RecordBatch, config: SimilarityConfig) -> np.ndarray:
    """Return the component pairs that have matching texts on opposite sides of a tile."""
    shingle_sets = WeightedSets.of_shingles(chunk["text"], config.shingle_words)
    totals, (row_idx, units) = shingle_sets.totals, shingle_sets.units()
    on_left = chunk["on_left"].to_numpy(zero_copy_only=False)
    components = chunk["component"].to_numpy()
    edges = []
    for start, size in zip(*find_runs(chunk["tile"].to_numpy())):
        rows = np.arange(start, start + size)
        unit_slice = slice(*np.searchsorted(row_idx, [start, start + size]))
        left = rows[on_left[rows]]
        right = rows[~on_left[rows]]
        overlaps = _count_overlaps(
            row_idx[unit_slice] - start, units[unit_slice], on_left[rows]
        )
        i, j = np.nonzero(
            overlaps / (totals[left, None] + totals[right] - overlaps)
            >= config.threshold
        )
        edges.append([components[left[i]], components[right[j]]])
    return np.hstack(edges)


def _count_overlaps(
    row_idx: np.ndarray, units: np.ndarray, on_left: np.ndarray
) -> np.ndarray:
    """Count the units (shingle occurrences) shared by each left-right pair by multiplying incidence matrices."""
    distinct_units, col_idx = np.unique(units, return_inverse=True)
    present = np.zeros((2, len(distinct_units)), bool)
    present[on_left[row_idx].view(np.uint8), col_idx] = True
    on_both_sides = present.all(axis=0)
    row_idx = row_idx[on_both_sides[col_idx]]
    col_idx = (np.cumsum(on_both_sides) - 1)[col_idx[on_both_sides[col_idx]]]
    overlaps = np.zeros((on_left.sum(), len(on_left) - on_left.sum()))
    for start in range(0, on_both_sides.sum(), _UNITS_PER_PRODUCT):
        in_batch = (start <= col_idx) & (col_idx < start + _UNITS_PER_PRODUCT)
        incidence = np.zeros(
            (len(on_left), col_idx[in_batch].max() - start + 1), np.float32
        )
        incidence[row_idx[in_batch], col_idx[in_batch] - start] = 1
        overlaps += incidence[on_left] @ incidence[~on_left].T
    return overlaps
