"""Store GeoJSON feed responses as files and flatten their features into event columns.

A *poll* is one response: ``(poll_id, fetched_at, body)``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode_outer,
    from_json,
    get,
    to_variant_object,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tremorlake.functions.dates import from_epoch_ms
from tremorlake.functions.geo import is_valid_position
from tremorlake.functions.values import (
    empty_to_null,
    json_integer,
    json_number,
    json_text,
)
from tremorlake.sources.documents import (
    read_documents,
    stream_documents,
    write_documents,
)

# Leaf fields are variants so that a value of the wrong type becomes null instead of being coerced,
# without affecting the feature's other fields.
FEATURE_SCHEMA = """struct<
    id: variant,
    properties: struct<
        title: variant, time: variant, mag: variant, magType: variant, alerta: variant, alert: variant,
        tsunami: variant, dmin: variant, gap: variant, sig: variant, net: variant>,
    geometry: struct<coordinates: array<variant>>>"""
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_TYPED_VALUES = {
    "id": json_text("id"),
    **{
        name: json_text(f"properties.{name}")
        for name in ("title", "magType", "alerta", "alert", "net")
    },
    **{name: json_number(f"properties.{name}") for name in ("mag", "dmin", "gap")},
    **{name: json_integer(f"properties.{name}") for name in ("tsunami", "sig")},
    "time": json_integer("properties.time", "bigint"),
    **{
        name: json_number(f"get(geometry.coordinates, {n})")
        for n, name in enumerate(("lon", "lat", "depth"))
    },
}
_EVENT_FIELDS = {
    "event_id": "id",
    "title": "title",
    "event_time": from_epoch_ms("time"),
    "magnitude": "mag",
    "magnitude_type": empty_to_null("magType"),
    "alert_level": f"coalesce({empty_to_null('alerta')}, {empty_to_null('alert')})",
    "tsunami": "tsunami",
    "station_distance": "dmin",
    "azimuthal_gap": "gap",
    "significance": "sig",
    "lon": "lon",
    "lat": "lat",
    "depth_km": "depth",
    "network": "net",
}

DOCUMENT_LEVEL_FEATURE_NO = -1
_REJECT_REASON_SQL = f"""CASE
    WHEN feature_no = {DOCUMENT_LEVEL_FEATURE_NO} THEN 'bad_document'
    WHEN {empty_to_null("event_id")} IS NULL THEN 'no_id'
    WHEN event_time IS NULL THEN 'no_time'
    WHEN lon IS NULL OR lat IS NULL THEN 'no_position'
    WHEN NOT {is_valid_position()} THEN 'out_of_range'
END"""
_WITHOUT_ESCAPED_QUOTES = r"""replace(replace(body, r'\\', '_'), r'\"', '_')"""

POLL_FILE_PATTERN = r"/poll-([0-9]+)-at-(-?[0-9]+)\.geojson$"
POLL_FILE_NAME_SQL = (
    "concat('poll-', poll_id, '-at-', unix_micros(fetched_at), '.geojson')"
)


def parse_polls(polls: DataFrame) -> DataFrame:
    """Return one row per feature with its poll metadata, zero-based ``feature_no``, event columns and ``reason``.

    ``reason`` is the rejection reason, or null for a valid feature. A body that is malformed JSON or has no features
    array produces a single row with ``feature_no`` -1. Duplicate JSON keys resolve to the last value.
    """
    # Variant parsing rejects duplicate keys, so fall back to parsing each feature of such a document as a struct.
    fallback_features = zip_with(
        _parse_features_array("string"),
        _parse_features_array("string", _WITHOUT_ESCAPED_QUOTES),
        _json_object_or_null,
    )
    poll_columns = polls.drop("body").columns
    typed_struct = f"struct({', '.join(f'{expr} AS {name}' for name, expr in _TYPED_VALUES.items())})"
    # Wrap each conversion in a single-row generator so downstream filters reuse its result instead of re-evaluating it.
    return (
        polls.select(
            *poll_columns,
            explode_outer(
                array(coalesce(_parse_features_array("variant"), fallback_features))
            ).alias("features"),
        )
        .selectExpr(
            *poll_columns,
            "features IS NULL AS unreadable",
            "posexplode_outer(features) AS (position, element)",
        )
        .filter("unreadable OR position IS NOT NULL")
        .selectExpr(
            *poll_columns,
            "position",
            f"inline(array(try_cast(element AS {FEATURE_SCHEMA})))",
        )
        .selectExpr(
            *poll_columns,
            f"coalesce(position, {DOCUMENT_LEVEL_FEATURE_NO}) AS feature_no",
            f"inline(array({typed_struct}))",
        )
        .selectExpr(
            *poll_columns,
            "feature_no",
            *(f"{expr} AS {name}" for name, expr in _EVENT_FIELDS.items()),
        )
        .selectExpr("*", f"{_REJECT_REASON_SQL} AS reason")
    )


def _json_object_or_null(text: Column, bare: Column) -> Column:
    """Parse ``text`` as a feature if it is a JSON object, otherwise return null.

    As text, an object is indistinguishable from a string containing one. ``bare`` is the same element with escaped
    quotes masked, which leaves quotes in an object but none in a string.
    """
    return when(
        bare.contains('"'),
        to_variant_object(from_json(text, FEATURE_SCHEMA, STRICT_JSON_OPTIONS)),
    )


def _parse_features_array(element_type: str, text: str = "body") -> Column:
    """Parse the features array, returning null unless ``body`` is exactly one JSON value.

    Spark ignores content after the first value. To detect it, the body is wrapped in an array with a trailing sentinel,
    which is the second element only if nothing else follows. The sentinel is the body's hash, so it cannot be spoofed.
    """
    wrapped_json = F.expr(
        f"""concat('[', {text}, ',{{"seal":', xxhash64(body), '}}]')"""
    )
    parsed = from_json(
        wrapped_json,
        f"array<struct<features: array<{element_type}>, seal: bigint>>",
        STRICT_JSON_OPTIONS,
    )

    def get_features_if_valid(values: Column) -> Column:
        return when(
            get(values, 1)["seal"] == xxhash64("body"), get(values, 0)["features"]
        )

    return transform(array(parsed), get_features_if_valid)[0]


def write_poll_files(polls: DataFrame, output_dir: str) -> None:
    """Write each poll to a GeoJSON file named after its ID and fetch time."""
    write_documents(
        polls.dropDuplicates(["poll_id"]).selectExpr(
            f"{POLL_FILE_NAME_SQL} AS name",
            "0 AS position",
            # Append a newline: Spark skips empty files, so an empty response would never be quarantined.
            r"concat(coalesce(body, ''), '\n') AS text",
        ),
        output_dir,
    )


def read_poll_files(spark: SparkSession, path: str) -> DataFrame:
    """Read single-line or multiline GeoJSON files as polls.

    Files not named by ``write_poll_files`` use their path hash as ``poll_id`` and modification time as ``fetched_at``.
    """
    return _documents_to_polls(read_documents(spark, path))


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read all features, including invalid ones, from the GeoJSON files under ``path`` as event columns."""
    features = parse_polls(read_poll_files(spark, path)).filter(
        f"feature_no != {DOCUMENT_LEVEL_FEATURE_NO}"
    )
    return features.drop("fetched_at", "reason")


def stream_poll_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream GeoJSON files as polls. See ``read_poll_files``."""
    return _documents_to_polls(stream_documents(spark, path, files_per_batch))


def _documents_to_polls(documents: DataFrame) -> DataFrame:
    def extract_from_filename(group: int) -> str:
        return (
            f"try_cast(regexp_extract(path, r'{POLL_FILE_PATTERN}', {group}) AS bigint)"
        )

    return documents.selectExpr(
        f"coalesce({extract_from_filename(1)}, shiftrightunsigned(xxhash64(path), 1)) AS poll_id",
        f"coalesce(timestamp_micros({extract_from_filename(2)}), modified_at) AS fetched_at",
        "body",
    )
