"""Test scalar expressions against hand-computed values."""

import math
import struct
from datetime import date

import numpy as np
import pytest

from tests.support import same
from tremorlake.functions import dates, geo, rings, values
from tremorlake.functions.statistics import correlation_p_value

SQUARE = "array(array(array(0D, 0D), array(0D, 10D), array(10D, 10D), array(10D, 0D), array(0D, 0D)))"

CASES = {
    "a degree on the equator": (geo.haversine_km("0", "0", "1", "0"), 111.194927),
    "across the antimeridian": (
        geo.haversine_km("179.5", "0", "-179.5", "0"),
        111.194927,
    ),
    "a degree at 60 north": (geo.haversine_km("0", "60", "1", "60"), 55.596934),
    "antipodes": (geo.haversine_km("0", "0", "180", "0"), 20015.086796),
    "over the pole": (geo.haversine_km("0", "89", "180", "89"), 222.389853),
    "distance to nowhere": (geo.haversine_km("0", "0", "NULL", "0"), None),
    "metres on the mean sphere": (
        f"round({geo.sphere_distance_m('0', '0', '1', '0')}, 2)",
        111195.08,
    ),
    "a point without depth": (geo.point("5", "6"), (5.0, 6.0, None)),
    "the corner of the globe is located": (geo.is_valid_position("-180", "90"), True),
    "beyond the pole is not": (geo.is_valid_position("0", "90.1"), False),
    "cells round down": (geo.floor_degree("-0.5"), -1),
    "the last instant of a day": (
        dates.utc_date("TIMESTAMP '2024-01-31 23:59:59.999999Z'"),
        date(2024, 1, 31),
    ),
    "a day before 1970": (
        dates.utc_date("TIMESTAMP '1969-12-31 23:59:59.5Z'"),
        date(1969, 12, 31),
    ),
    "the month in UTC": (
        dates.utc_month("TIMESTAMP '2024-01-31 23:00:00Z'"),
        "2024-01",
    ),
    "ISO text is cut": (
        dates.format_iso_timestamp("TIMESTAMP '2024-01-01 00:00:00.123999Z'"),
        "2024-01-01T00:00:00.123Z",
    ),
    "epoch milliseconds": (
        dates.format_iso_timestamp(dates.from_epoch_ms("1704067200000")),
        "2024-01-01T00:00:00.000Z",
    ),
    "a time that the session's zone skips": (
        dates.format_iso_timestamp(
            dates.from_utc_ntz("TIMESTAMP_NTZ '2024-09-29 02:30:00.5'")
        ),
        "2024-09-29T02:30:00.500Z",
    ),
    "a time beyond the calendar": (dates.from_epoch_ms("9000000000000000000"), None),
    "a leap day": (dates.parse_date_strict("'2024-02-29'"), date(2024, 2, 29)),
    "an impossible date": (dates.parse_date_strict("'2025-02-30'"), None),
    "a short date": (dates.parse_date_strict("'2025-2-3'"), None),
    "a date with a newline": (dates.parse_date_strict(r"'2025-02-03\n'"), None),
    "the closing vertex counts": (rings.vertex_mean(SQUARE, 0), 4.0),
    "one pair of quotes goes": (rings.unquote("""'""[]""'"""), '"[]"'),
    "empty text": (values.empty_to_null("''"), None),
    "NaN as zero": (values.zero_if_missing("double('nan')"), 0.0),
    "halves go away from zero": (values.format_decimal("-1.125D"), -1.13),
    "counts go up": (values.ceil_count("-0.3D"), 0),
    "half the log scale": (values.log_weight("3", "15"), 0.5),
    "a peak below one": (values.log_weight("0.5", "0.5"), 0.584963),
    "no weight from minus one down": (values.log_weight("-1", "5"), None),
    "exponent form": (values.parse_decimal("'-3.1e-2'"), -0.031),
    "a suffix is no number": (values.parse_decimal("'1d'"), None),
    "nor is an overflow": (values.parse_decimal("'1e999'"), None),
    "a series name and back": (
        values.parse_region_id(values.series_column_name("17")),
        17,
    ),
    "series names are lower case": (values.parse_region_id("'BBOX7'"), None),
}


@pytest.mark.parametrize("case", CASES)
def test_expression(spark, case):
    expression, expected = CASES[case]
    assert same(spark.sql(f"SELECT {expression}").first()[0], expected)


@pytest.mark.parametrize("freedom", [1, 2, 3, 6, 9])
def test_p_value_matches_integrated_t_density(spark, freedom):
    r = -0.6
    t = np.linspace(0, abs(r) * math.sqrt(freedom / (1 - r * r)), 20_001)
    scale = (
        math.gamma((freedom + 1) / 2)
        / math.gamma(freedom / 2)
        / math.sqrt(freedom * math.pi)
    )
    expected = 1 - 2 * np.trapezoid(
        scale * (1 + t * t / freedom) ** (-(freedom + 1) / 2), t
    )
    assert spark.sql(f"SELECT {correlation_p_value(f'{r}D', freedom)}").first()[
        0
    ] == pytest.approx(expected)
