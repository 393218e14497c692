"""SQL fragments for the DuckDB reference queries that tests compare job output against.

The queries read each dataset from a view of the same name and return timezone-naive UTC timestamps.
"""

from __future__ import annotations


def _with_utc_timestamps(table: str, *timestamp_cols: str) -> str:
    replacements = ", ".join(
        f'make_timestamp(epoch_us("{column}")) AS "{column}"'
        for column in timestamp_cols
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


RESPONSES = (
    f"(SELECT DISTINCT * FROM {_with_utc_timestamps('api_responses', 'fetched_at')})"
)
UPLOADS = _with_utc_timestamps("lake_files", "uploaded_at")
READINGS = _with_utc_timestamps("ride_history", "timestamp", "last_updated")
PARKS = _with_utc_timestamps("park_history", "loaded_at")
REQUESTS = _with_utc_timestamps("park_requests", "requested_at")

PARK_WAITS = f"(SELECT * FROM {READINGS} WHERE park_id IS NOT NULL AND is_open AND wait_time >= 0)"
RIDE_WAITS = f"(SELECT * FROM {PARK_WAITS} WHERE ride_id IS NOT NULL)"
RIDE_READINGS = (
    f"(SELECT * FROM {READINGS} WHERE park_id IS NOT NULL AND ride_id IS NOT NULL)"
)

FOLDER_TIME = """CASE WHEN regexp_full_match(concat_ws('/', year, month, day, hour, minute), '[0-9]+(/[0-9]+){4}')
    THEN try_strptime(concat_ws('/', year, month, day, hour, minute), '%Y/%m/%d/%H/%M') END"""
BRONZE_QUEUE = f"(SELECT *, {FOLDER_TIME} AS folder_time FROM {_with_utc_timestamps('bronze_queue', 'uploaded_at')})"
BRONZE_PARKS = f"(SELECT *, {FOLDER_TIME} AS folder_time FROM {_with_utc_timestamps('bronze_parks', 'uploaded_at')})"

CATEGORY = """CASE WHEN wait_time BETWEEN 16 AND 45 THEN 'Medium' WHEN wait_time >= 46 THEN 'Long'
    WHEN wait_time <> 0 THEN 'Short' WHEN wait_time IS NULL THEN 'Unknown' ELSE 'None' END"""


def try_parse_json(text: str) -> str:
    return f"(CASE WHEN json_valid({text}) THEN {text} END)::JSON"


def field(json_expr: str, name: str) -> str:
    return f"json_extract({json_expr}, '$.{name}')"


def items(json_expr: str) -> str:
    return f"(CASE WHEN json_type({json_expr}) = 'ARRAY' THEN json_extract({json_expr}, '$[*]') END)"


def scalar(json_expr: str, name: str) -> str:
    json_args = f"{json_expr}, '$.{name}'"
    return f"(CASE WHEN json_type({json_args}) NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string({json_args}) END)"


def try_parse_integer(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END)"


def order_desc_nulls_last(*columns: str) -> str:
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


def latest(relation: str, keys: str, *order_cols: str) -> str:
    """Build a subquery that deduplicates by ``keys``, keeping the row that ranks highest by ``order_cols``."""
    row_number = f"row_number() OVER (PARTITION BY {keys} ORDER BY {order_desc_nulls_last(*order_cols)})"
    return f"(SELECT * FROM {relation} QUALIFY {row_number} = 1)"
