"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory under the data directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EVENT_TYPES = {
    "event_id": "string",
    "title": "string",
    "event_time": "timestamp",
    "magnitude": "double",
    "magnitude_type": "string",
    "alert_level": "string",
    "tsunami": "int",
    "station_distance": "double",
    "azimuthal_gap": "double",
    "significance": "int",
    "lon": "double",
    "lat": "double",
    "depth_km": "double",
    "network": "string",
}
EVENT_COLUMNS = list(EVENT_TYPES)

# Geocoding uses only the place columns; street and house number are ignored.
PLACE_COLUMNS = ["postal_code", "city", "province", "country"]
ADDRESS_COLUMNS = ["street", "house_number", *PLACE_COLUMNS]
USER_COLUMNS = ["user_id", "username", "email", *ADDRESS_COLUMNS]

SERIES_KEY_COLUMNS = ["metric", "region_id"]
MAGNITUDE, COUNT = "magnitude", "count"

_PLACE_FIELDS = ", ".join(f"{name} string" for name in PLACE_COLUMNS)
_ADDRESS_FIELDS = ", ".join(f"{name} string" for name in ADDRESS_COLUMNS)

SCHEMAS = {
    "earthquakes": ", ".join(
        f"{name} {sql_type}" for name, sql_type in EVENT_TYPES.items()
    ),
    "feed_polls": "poll_id bigint, fetched_at timestamp, body string",
    "region_boxes": "line_no bigint, region_id bigint, coordinates string",
    "daily_history": "region_id bigint, metric string, fecha date, val double",
    "published_forecasts": "region_id bigint, metric string, fecha string, val double",
    "forecast_files": "file_id bigint, metric string, written_at timestamp, body string",
    "app_users": f"user_id bigint, username string, email string, {_ADDRESS_FIELDS}",
    "geocoder_hits": f"{_PLACE_FIELDS}, hit_rank int, lat double, lon double",
    "signups": f"signup_id bigint, submitted_at timestamp, username string, email string, {_ADDRESS_FIELDS}",
    "address_changes": f"change_id bigint, changed_at timestamp, user_id bigint, {_ADDRESS_FIELDS}",
    "app_requests": (
        "request_id bigint, requested_at timestamp, route string, user_id bigint, login_key string, fecha string"
    ),
    "plate_vertices": "line_no bigint, plate string, lat double, lon double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same data directory."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single file path but accepts a glob pattern that matches it.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any query plan."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or scores. Arrow embeds the rows in the plan, avoiding Python tasks."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return (
        spark.createDataFrame(arrow_table, spark_schema)
        if rows
        else empty_table(spark, schema)
    )
