"""Null handling, formatting and strict parsing of scalar values."""

DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# In wide-format files, a region's column name is this prefix followed by its id.
SERIES_PREFIX = "bbox"


def optimizer_barrier(expression: str) -> str:
    """Wrap ``expression`` in a single-row generator to prevent inlining. Select the result with an alias.

    The optimizer inlines a plain column's expression into every filter and lambda that references it, which is very
    slow for an expensive parse. It does not inline through a generator.
    """
    return f"explode(array({expression}))"


def empty_to_null(text: str) -> str:
    """Replace an empty string with null."""
    return f"nullif({text}, '')"


def zero_if_missing(number: str) -> str:
    """Replace null and NaN with 0."""
    return f"coalesce(nanvl({number}, 0D), 0D)"


def format_decimal(number: str, scale: int = 2) -> str:
    """Round ``number`` to ``scale`` decimal places, with ties rounded away from zero."""
    return f"round({number}, {scale})"


def ceil_count(number: str) -> str:
    """Round a forecast count up to an integer."""
    return f"ceil({number})"


def log_weight(value: str, max_value: str) -> str:
    """Log-normalize ``value`` so that ``max(max_value, 1)`` maps to 1. Return null if ``value <= -1``."""
    return f"(log1p({value}) / log1p(greatest({max_value}, 1)))"


def parse_decimal(text: str) -> str:
    """The finite number that ``text`` spells in decimal or exponent form, else null."""
    number = f"try_cast({text} AS double)"
    return f"if({text} RLIKE r'{DECIMAL_PATTERN}' AND abs({number}) < double('inf'), {number}, NULL)"


def series_column_name(region_id: str) -> str:
    """Return a region's column name in a wide-format file."""
    return f"concat('{SERIES_PREFIX}', {region_id})"


def parse_region_id(column_name: str) -> str:
    """Extract the region id from a wide-format column name, returning null for any other column."""
    return rf"try_cast(regexp_extract({column_name}, r'^{SERIES_PREFIX}([0-9]+)\z') AS bigint)"


def json_text(variant: str) -> str:
    """Extract a JSON string, returning null for any other type."""
    return f"if(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"


def json_integer(variant: str, sql_type: str = "int") -> str:
    """Extract a JSON integer that fits ``sql_type``. Anything else is null, including fractions and numeric strings."""
    return f"if(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS {sql_type}), NULL)"


def json_number(variant: str) -> str:
    """Extract a JSON number. Other types yield null because their serialized JSON cannot be cast to a double."""
    return (
        f"try_cast(if(is_variant_null({variant}), NULL, to_json({variant})) AS double)"
    )
