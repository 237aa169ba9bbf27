"""Save and load a neighbour graph as Parquet tables, so it can be built once and reused across applications."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.llm.neighbour_graph import NeighbourGraph
from tremorlake.sources.tables import create_local_table

_TABLE_SCHEMAS = {
    "nodes": "node bigint, vector binary",
    "members": "node bigint, vec_id bigint",
    "links": "node bigint, circle array<bigint>",
}
_METADATA_FIELDS = {
    "n_nodes": "bigint",
    "width": "int",
    "dtype": "string",
    "block_size": "int",
}


def save_graph(graph: NeighbourGraph, path: str) -> DataFrame:
    """Write a graph, which may be empty, to a new directory and return its metadata as a single-row DataFrame.

    The metadata is written last, so an interrupted save cannot be loaded.
    """
    for name in _TABLE_SCHEMAS:
        getattr(graph, name).write.parquet(f"{path}/{name}", compression="zstd")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _METADATA_FIELDS.items()
    )
    metadata = create_local_table(
        graph.nodes.sparkSession,
        [tuple(getattr(graph, name) for name in _METADATA_FIELDS)],
        schema,
    )
    metadata.write.parquet(f"{path}/shape")
    return metadata


def load_graph(spark: SparkSession, path: str) -> NeighbourGraph:
    """Load a graph written by ``save_graph``. Its tables are read in place, without copying."""
    tables = {
        name: spark.read.schema(schema).parquet(f"{path}/{name}")
        for name, schema in _TABLE_SCHEMAS.items()
    }
    return NeighbourGraph(
        **tables, **spark.read.parquet(f"{path}/shape").first().asDict()
    )
