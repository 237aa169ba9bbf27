"""UTC date conversion, formatting and parsing, all independent of the session time zone."""

from datetime import date, timedelta

LOOKBACK_DAYS = 10

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_month(timestamp: str) -> str:
    """Return the UTC month of a timestamp as ``YYYY-MM``."""
    return f"substring_index(string({utc_date(timestamp)}), '-', 2)"


def format_iso_timestamp(timestamp: str) -> str:
    """An instant as ``2025-01-01T00:00:00.123Z``, cut to milliseconds."""
    # Spark's date_format uses the session time zone, which skips an hour when daylight saving time starts.
    hour, minute, second, millisecond = (
        f"lpad(pmod(unix_millis({timestamp}), {unit_ms * modulus}) DIV {unit_ms}, {digits}, '0')"
        for unit_ms, modulus, digits in (
            (3_600_000, 24, 2),
            (60_000, 60, 2),
            (1000, 60, 2),
            (1, 1000, 3),
        )
    )
    return f"concat({utc_date(timestamp)}, 'T', {hour}, ':', {minute}, ':', {second}, '.', {millisecond}, 'Z')"


def from_epoch_ms(epoch_ms: str) -> str:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    in_range = f"{epoch_ms} BETWEEN {MIN_EPOCH_MS} AND {MAX_EPOCH_MS}"
    return f"if({in_range}, timestamp_millis({epoch_ms}), NULL)"


def from_utc_ntz(timestamp_ntz: str) -> str:
    """The instant at which a UTC clock shows a zoneless timestamp, even one that the session's zone skips."""
    return f"timestamp(concat(string({timestamp_ntz}), 'Z'))"


def parse_date_strict(text: str) -> str:
    """Parse ``text`` as a date, returning null unless it is a valid date in exactly ``YYYY-MM-DD`` format."""
    return rf"if({text} RLIKE r'^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z', try_cast({text} AS date), NULL)"


def between_days(timestamp: str, start: date, end: date) -> str:
    """Check whether a timestamp is between UTC midnight on ``start`` (inclusive) and ``end`` (exclusive)."""
    return f"({timestamp} >= TIMESTAMP '{start} 00:00:00Z' AND {timestamp} < TIMESTAMP '{end} 00:00:00Z')"


def in_lookback(timestamp: str, as_of: date, days: int = LOOKBACK_DAYS) -> str:
    """Check whether a timestamp is in the lookback window of ``days`` full UTC days before ``as_of``."""
    return between_days(timestamp, as_of - timedelta(days=days), as_of)


def date_literal(day: date | None) -> str:
    """Return a SQL date literal, or a null of type date for ``None``."""
    return f"DATE '{day}'" if day else "CAST(NULL AS date)"
