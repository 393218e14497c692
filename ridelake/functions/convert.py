"""SQL expressions that cast strings to typed values, returning NULL for invalid input.

Spark's built-in casts are too lenient for monitoring feed quality: they accept ``yes`` as true, ``12d`` as
a number and ``2025`` as a timestamp. Each conversion here validates the format first.
"""

from __future__ import annotations

from ridelake.functions.sql_text import literal

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_SECONDS = r"(?::\d\d(?:\.\d++)?)"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_FULL_TIMESTAMP = rf"{_DATE}T\d\d:\d\d{_SECONDS}{_OFFSET}"
_ANY_TIMESTAMP = rf"{_DATE}(?:[T ]\d\d:\d\d{_SECONDS}?{_OFFSET}?)?"
# Maps each partial-timestamp pattern to the default for its missing part: time of day, seconds or UTC offset.
_TIMESTAMP_DEFAULTS = {
    r"^.{10}\z": "T00:00",
    r"^.{16}(?!:)": ":00",
    r"^.{19}[.\d]*\z": "Z",
}


def _full_match_sql(text: str, pattern: str) -> str:
    return f"{text} RLIKE " + literal(rf"^(?:{pattern})\z")


def integer(text: str) -> str:
    """Build SQL that parses optionally signed digits as a BIGINT."""
    is_integer = _full_match_sql(text, r"[+-]?\d+")
    return f"IF({is_integer}, try_cast({text} AS BIGINT), NULL)"


def decimal(text: str) -> str:
    """Build SQL that parses a number with an optional decimal point and exponent as a DOUBLE."""
    is_number = _full_match_sql(text, r"[+-]?(?:\d++\.?\d*+|\.\d+)(?:[eE][+-]?\d+)?")
    return f"IF({is_number}, try_cast({text} AS DOUBLE), NULL)"


def boolean(text: str) -> str:
    """Build SQL that parses ``true`` or ``false`` (case-insensitive) as a BOOLEAN."""
    return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def instant(text: str) -> str:
    """Build SQL that parses an ISO-8601 date or timestamp. No offset means UTC, regardless of session time zone."""
    normalized = text
    for pattern, default in _TIMESTAMP_DEFAULTS.items():
        normalized = f"regexp_replace({normalized}, {literal(pattern)}, '$0{default}')"
    return (
        f"try_cast(CASE WHEN {_full_match_sql(text, _FULL_TIMESTAMP)} THEN {text}"
        f" WHEN {_full_match_sql(text, _ANY_TIMESTAMP)} THEN {normalized} END AS TIMESTAMP_LTZ)"
    )


def folder_time(
    year: str = "year",
    month: str = "month",
    day: str = "day",
    hour: str = "hour",
    minute: str = "minute",
) -> str:
    """Build SQL for the UTC timestamp of five partition values, zero-padded or not; NULL if they are invalid."""
    parts = (year, month, day, hour, minute)
    is_valid_format = _full_match_sql(
        f"concat_ws('/', {', '.join(parts)})", r"0*[1-9]\d{0,3}(?:/\d+){4}"
    )
    int_parts = ", ".join(f"try_cast({part} AS INT)" for part in parts)
    return f"IF({is_valid_format}, try_make_timestamp_ltz({int_parts}, 0, 'UTC'), NULL)"
