"""Read and write CSV files in which row order is significant, such as the region and plate files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators.ordering import with_row_number
from tremorlake.sources.stored import commit

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_ordered_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read and cast the given CSV columns, with row order in ``line_no``. Values that fail to cast become null.

    An existing ``line_no`` column is preserved. Otherwise, data rows are numbered from 1 across files in name order.
    """
    # Use a null marker that never occurs, so a quoted empty field stays a string and only an unquoted one is null.
    raw_df = spark.read.csv(path, multiLine=True, nullValue="\0", **CSV_OPTIONS)
    typed_columns = [
        f"try_cast({name} AS {sql_type}) AS {name}"
        for name, sql_type in column_types.items()
    ]
    if "line_no" in raw_df.columns:
        return raw_df.selectExpr("bigint(line_no) AS line_no", *typed_columns)
    with_position_df = raw_df.selectExpr(
        "_metadata.file_path AS _file",
        "monotonically_increasing_id() AS _position",
        *typed_columns,
    )
    return with_row_number(with_position_df, "line_no", ["_file", "_position"]).select(
        "line_no", *column_types
    )


def write_ordered_csv(df: DataFrame, order_by: str, location: str) -> str:
    """Write ``df`` sorted by ``order_by`` across CSV part files in name order, and return the commit directory."""
    return commit(
        df.sparkSession,
        df.orderBy(order_by).write.format("csv").options(**CSV_OPTIONS),
        location,
    )


def read_region_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV of ``new_cluster_id`` and quoted JSON ``coordinates`` as ``(line_no, region_id, coordinates)``."""
    df = read_ordered_csv(
        spark, path, {"new_cluster_id": "bigint", "coordinates": "string"}
    )
    return df.withColumnRenamed("new_cluster_id", "region_id")


def write_region_file(regions: DataFrame, location: str) -> str:
    """Write ``regions(region_id, coordinates)`` sorted by ID and return the commit directory."""
    df = regions.selectExpr("region_id AS new_cluster_id", "coordinates")
    return write_ordered_csv(df, "new_cluster_id", location)


def read_plate_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a plate boundary file as ``(line_no, plate, lat, lon)``. Row order gives the order of the vertices."""
    return read_ordered_csv(
        spark, path, {"plate": "string", "lat": "double", "lon": "double"}
    )
