r"""Export the event catalog as bulk load files for the spatial database, in PostgreSQL ``COPY`` text format.

Each row is one line of tab-separated fields in ``LOAD_COLUMN_TYPES`` order. Null is ``\N``, and backslashes, tabs and
line breaks are escaped, so files can be written, split and loaded in parallel. Positions are PostGIS geometries.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    expr,
    inline,
    lit,
    replace,
    split,
    struct,
    transform,
    when,
)

from tremorlake.functions.geo import point
from tremorlake.functions.values import empty_to_null, optimizer_barrier
from tremorlake.functions.wkb import geometry_point, point_geometry
from tremorlake.sources.database import EVENT_SOURCES, GEOMETRY
from tremorlake.sources.stored import commit
from tremorlake.sources.tables import EVENT_TYPES

GEOMETRY_2D_COLUMN = "coordenadas2d"
LOAD_COLUMN_TYPES = {
    column: EVENT_TYPES[name] for name, column in EVENT_SOURCES.items()
}
LOAD_COLUMN_TYPES |= {GEOMETRY: "string", GEOMETRY_2D_COLUMN: "string"}

_NULL, _BACKSLASH = r"\N", "\\"
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def write_load_files(events: DataFrame, location: str) -> str:
    """Commit the events as the latest export at ``location``, one file per task, and return the commit directory."""
    column_exprs = {column: name for name, column in EVENT_SOURCES.items()} | {
        "fecha": "concat(timestampadd(MICROSECOND, unix_micros(event_time), TIMESTAMP_NTZ '1970-01-01'), '+00')",
        "tipomagnitud": empty_to_null("magnitude_type"),
        "alerta": empty_to_null("alert_level"),
        GEOMETRY: point_geometry("position", with_depth=True),
        GEOMETRY_2D_COLUMN: point_geometry("position"),
    }
    with_position_df = events.selectExpr(
        *EVENT_SOURCES, f"{point('lon', 'lat', 'depth_km')} AS position"
    )
    lines = with_position_df.select(
        concat_ws(
            "\t",
            *(
                _encode_field(expr(column_exprs[column]))
                for column in LOAD_COLUMN_TYPES
            ),
        )
    )
    return commit(events.sparkSession, lines.write.format("text"), location)


def read_load_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse files written by ``write_load_files`` into typed database columns."""
    df = spark.read.text(input_dir, lineSep="\n").selectExpr(
        optimizer_barrier(r"split(value, '\t')") + " AS fields"
    )
    typed_columns = (
        _text(df["fields"][n]).cast(sql_type).alias(name)
        for n, (name, sql_type) in enumerate(LOAD_COLUMN_TYPES.items())
    )
    # Use a single-row generator so that geometries are not unescaped again for every byte read from them.
    return df.select(inline(array(struct(*typed_columns))))


def with_coordinates(df: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` from the 2D geometry and ``depth_km`` from the 3D geometry."""
    points = df.selectExpr(
        "*",
        f"{geometry_point(GEOMETRY_2D_COLUMN)} AS flat",
        f"{geometry_point(GEOMETRY)} AS deep",
    )
    return points.select(*df.columns, "flat.lon", "flat.lat", "deep.depth_km")


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), replacements.items(), text
    )


def _encode_field(value: Column) -> Column:
    return coalesce(
        _replace_all(value.cast("string"), {_BACKSLASH: 2 * _BACKSLASH, **_ESCAPES}),
        lit(_NULL),
    )


def _text(field: Column) -> Column:
    """Unescape a field, splitting on escaped backslashes first so the next character is not misread as an escape."""
    unescape_map = {escape: char for char, escape in _ESCAPES.items()}
    segments = transform(
        split(field, 4 * _BACKSLASH),
        lambda segment: _replace_all(segment, unescape_map),
    )
    return when(~field.contains(_BACKSLASH), field).when(
        field != _NULL, array_join(segments, _BACKSLASH)
    )
