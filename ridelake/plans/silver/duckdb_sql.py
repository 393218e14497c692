"""DuckDB reference queries for the expected output of the silver jobs. The parks queries omit ``processed_at``."""

from __future__ import annotations

from ridelake.functions.duckdb_sql import (
    BRONZE_PARKS,
    BRONZE_QUEUE,
    CATEGORY,
    PARKS,
    READINGS,
    try_parse_json,
    field,
    try_parse_integer,
    items,
    latest,
    scalar,
)
from ridelake.plans.bronze.duckdb_sql import LINES, LIVE_FILES

QUEUE_COLUMNS = "timestamp, park_id, land_id, land_name, ride_id, ride_name, is_open, wait_time, wait_time_category, last_updated"
PARK_COLUMNS = """company_id, company_name, park_id, park_name, continent, country, latitude, longitude, timezone,
    loaded_at, latitude + longitude IS NOT NULL AS has_coordinates, timezone IS NOT NULL AS has_timezone"""

_ISO_TIMESTAMP_PATTERN = r"(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)(?:Z|([+-])(\d\d):?(\d\d)?)?"


def _cast_failures(time_col: str, *columns: str) -> str:
    checks = [
        f"CASE WHEN {time_col} IS NULL THEN ['{time_col}', concat_ws('/', year, month, day, hour, minute)] END"
    ]
    checks += [
        f"CASE WHEN {col} IS NULL AND raw_{col} IS NOT NULL THEN ['{col}', raw_{col}] END"
        for col in columns
    ]
    return f"list_filter([{', '.join(checks)}], lambda failure: failure IS NOT NULL)"


def _decimal(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN {expr}::DOUBLE END"


def ride_elements(bronze: str) -> str:
    """Build a subquery that flattens ``bronze`` into typed ride rows, listing cast errors in ``failures``."""
    return f"""(
    WITH snapshots AS MATERIALIZED (FROM {bronze}),
    holders AS (
        SELECT *, NULL AS raw_land_id, 'General' AS land_name, {try_parse_json("rides")} AS held FROM snapshots
        UNION ALL
        SELECT * EXCLUDE (land), {scalar("land", "id")}, {scalar("land", "name")}, {field("land", "rides")}
        FROM (SELECT *, unnest({items(try_parse_json("lands"))}) AS land FROM snapshots)
    ),
    texts AS (
        SELECT *, {scalar("ride", "id")} AS raw_ride_id, {scalar("ride", "name")} AS ride_name,
            {scalar("ride", "is_open")} AS raw_is_open, {scalar("ride", "wait_time")} AS raw_wait_time,
            {scalar("ride", "last_updated")} AS raw_last_updated,
            regexp_extract(raw_last_updated, '^{_ISO_TIMESTAMP_PATTERN}$', ['local', 'sign', 'hours', 'minutes']) AS iso
        FROM (SELECT * EXCLUDE (lands, rides, held), unnest({items("held")}) AS ride FROM holders)
    )
    SELECT *, folder_time AS timestamp, {try_parse_integer("raw_land_id")} AS land_id, {try_parse_integer("raw_ride_id")} AS ride_id,
        CASE lower(raw_is_open) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_open,
        {try_parse_integer("raw_wait_time")} AS wait_time, {CATEGORY} AS wait_time_category,
        try_cast(iso.local AS TIMESTAMP) - to_minutes(IF(iso.sign = '-', -1, 1)
            * (60 * ('0' || iso.hours)::INT + ('0' || iso.minutes)::INT)) AS last_updated,
        {_cast_failures("timestamp", "land_id", "ride_id", "is_open", "wait_time", "last_updated")} AS failures
    FROM texts)"""


def park_elements(bronze: str) -> str:
    """Build a subquery that flattens ``bronze`` into typed park rows, listing cast errors in ``failures``."""
    return f"""(
    SELECT id AS company_id, name AS company_name, folder_time AS loaded_at,
        {scalar("park", "id")} AS raw_park_id, {scalar("park", "name")} AS park_name,
        {scalar("park", "continent")} AS continent, {scalar("park", "country")} AS country,
        {scalar("park", "latitude")} AS raw_latitude, {scalar("park", "longitude")} AS raw_longitude,
        {scalar("park", "timezone")} AS timezone, {try_parse_integer("raw_park_id")} AS park_id,
        {_decimal("raw_latitude")} AS latitude, {_decimal("raw_longitude")} AS longitude,
        {_cast_failures("loaded_at", "park_id", "latitude", "longitude")} AS failures
    FROM (SELECT *, unnest({items(try_parse_json("parks"))}) AS park FROM {bronze}))"""


def queue_rows(bronze: str = BRONZE_QUEUE, condition: str = "true") -> str:
    return f"SELECT {QUEUE_COLUMNS} FROM {ride_elements(bronze)} WHERE len(failures) = 0 AND {condition}"


def watermark_predicate(
    column: str, history: str, comparison: str = ">", lookback: str = "0 MINUTES"
) -> str:
    return f"({column} {comparison} (SELECT max({column}) - INTERVAL {lookback} FROM {history})) IS NOT FALSE"


_STORED_QUEUE = f"SELECT {QUEUE_COLUMNS} FROM (SELECT *, {CATEGORY} AS wait_time_category FROM {READINGS}) AS stored"

QUEUE_TABLE = queue_rows()
PARKS_TABLE = (
    f"SELECT {PARK_COLUMNS} FROM {park_elements(BRONZE_PARKS)} WHERE len(failures) = 0"
)

REFRESH_STEPS = " UNION ALL ".join(
    f"""SELECT {step} AS step, '{table_name}' AS table_name, (SELECT count(*) FROM {bronze}) AS source_rows,
        count(*) FILTER (len(failures) = 0) AS rows_loaded, count(*) FILTER (len(failures) > 0) AS rows_quarantined,
        count(DISTINCT {time_col}::DATE) FILTER (len(failures) = 0) AS day_count
    FROM {build_subquery(bronze)}"""
    for step, table_name, bronze, build_subquery, time_col in (
        (1, "queue_times_cleaned", BRONZE_QUEUE, ride_elements, "timestamp"),
        (2, "parks_metadata_cleaned", BRONZE_PARKS, park_elements, "loaded_at"),
    )
)

QUEUE_AFTER_INCREMENT = f"{_STORED_QUEUE} UNION ALL {queue_rows(condition=watermark_predicate('timestamp', READINGS))}"
PARKS_AFTER_INCREMENT = f"SELECT {PARK_COLUMNS} FROM {PARKS} UNION ALL {PARKS_TABLE} AND {watermark_predicate('loaded_at', PARKS)}"

_IN_LOOKBACK = watermark_predicate("timestamp", READINGS, ">=", "60 MINUTES")
QUEUE_AFTER_LATE_MERGE = f"""
{_STORED_QUEUE}
WHERE NOT ({_IN_LOOKBACK} AND EXISTS (
    FROM {BRONZE_QUEUE} AS b WHERE b.folder_time = stored.timestamp AND b.park_id IS NOT DISTINCT FROM stored.park_id))
UNION ALL {queue_rows(condition=_IN_LOOKBACK)}"""

_DEDUPLICATED_SOURCE = latest(
    f"(FROM {ride_elements(BRONZE_QUEUE)} WHERE len(failures) = 0)",
    "timestamp, park_id, land_id, ride_id",
    *("uploaded_at", "last_updated", "wait_time", "is_open", "ride_name", "land_name"),
)
_KEY_JOIN_CONDITION = " AND ".join(
    f"w.{col} IS NOT DISTINCT FROM t.{col}"
    for col in ("timestamp", "park_id", "land_id", "ride_id")
)
QUEUE_AFTER_UPSERT = f"""
WITH w AS MATERIALIZED (SELECT {QUEUE_COLUMNS} FROM {_DEDUPLICATED_SOURCE}), t AS ({_STORED_QUEUE})
SELECT w.*, 'updated' AS action FROM t JOIN w ON {_KEY_JOIN_CONDITION}
UNION ALL SELECT w.*, 'inserted' FROM w ANTI JOIN t ON {_KEY_JOIN_CONDITION}
UNION ALL SELECT t.*, 'kept' FROM t ANTI JOIN w ON {_KEY_JOIN_CONDITION}"""

_BACKFILLED = "(timestamp::DATE BETWEEN '2025-03-30' AND '2025-04-01')"
QUEUE_AFTER_BACKFILL = f"{_STORED_QUEUE} WHERE NOT {_BACKFILLED} UNION ALL {queue_rows(condition=_BACKFILLED)}"

QUEUE_TIME_RANGE = f"{_STORED_QUEUE} WHERE timestamp >= '2025-03-14 18:00' AND timestamp < '2025-03-18 06:00'"

TOTALS_AROUND_RESTART = f"""
SELECT phase, timestamp::DATE AS day, count(*) AS row_count, count(DISTINCT park_id) AS park_count,
    coalesce(sum(wait_time), 0)::BIGINT AS wait_sum
FROM (SELECT 'after_stop' AS phase, * FROM ({_STORED_QUEUE}) UNION ALL SELECT 'after_restart', * FROM ({QUEUE_TABLE}))
GROUP BY ALL"""

BACKLOG = f"""
SELECT folder_time::DATE AS day, watermark, count(*) AS snapshot_rows, count(DISTINCT folder_time) AS folder_count,
    count(DISTINCT park_id) AS park_count, min(folder_time) AS first_minute, max(folder_time) AS last_minute
FROM (SELECT folder_time, park_id, (SELECT max(timestamp) FROM {READINGS}) AS watermark FROM {BRONZE_QUEUE})
WHERE folder_time > coalesce(watermark, '-infinity')
GROUP BY ALL"""

_CORRECTABLE_VALUES = (
    "[['is_open', 'yes'], ['is_open', '1'], ['wait_time', 'n/a'], ['wait_time', '']]"
)
QUEUE_AFTER_REPLAY = f"""
SELECT {QUEUE_COLUMNS}, len(failures) > 0 AS released
FROM (SELECT * REPLACE (IF(raw_is_open IN ('yes', '1'), true, is_open) AS is_open) FROM {ride_elements(BRONZE_QUEUE)})
WHERE list_has_all({_CORRECTABLE_VALUES}, failures)"""


def _valid_lines(source: str, *columns: str) -> str:
    return f"""(
    SELECT path, line_no, folder_time, year, month, day, hour, minute, {", ".join(columns)}
    FROM {LINES} WHERE problem IS NULL AND source = '{source}')"""


_LANDS, _RIDES, _PARKS = (
    f"{field('doc', name)}::VARCHAR AS {name}" for name in ("lands", "rides", "parks")
)
_LAKE_RIDES = ride_elements(
    _valid_lines("queue_times", "id AS park_id", _LANDS, _RIDES)
)
_LAKE_PARKS = park_elements(
    _valid_lines("parks_metadata", "line_no AS id", "path AS name", _PARKS)
)

FILE_LEDGER = f"""
SELECT path, source, upload_id, coalesce(lines, 0) AS line_count, coalesce(bad, 0) AS bad_lines,
    coalesce(lines - bad, 0) - coalesce(fruitful, 0) AS lines_without_rows,
    coalesce(loaded, 0) AS rows_loaded, coalesce(held, 0) AS rows_quarantined
FROM {LIVE_FILES}
LEFT JOIN (SELECT path, count(*) AS lines, count(problem) AS bad FROM {LINES} GROUP BY path) USING (path)
LEFT JOIN (
    SELECT path, count(DISTINCT line_no) AS fruitful,
        count(*) FILTER (len(failures) = 0) AS loaded, count(*) FILTER (len(failures) > 0) AS held
    FROM (
        SELECT path, line_no, failures FROM {_LAKE_RIDES}
        UNION ALL SELECT company_name, company_id, failures FROM {_LAKE_PARKS})
    GROUP BY path) USING (path)
WHERE source <> ''"""

_ROWS_PER_FILE = f"""
SELECT path, count(*) AS row_count, sum(wait_time)::BIGINT AS waits
FROM {_LAKE_RIDES} WHERE len(failures) = 0 GROUP BY 1"""

REPLACED_FILES = f"""
WITH every_upload AS (FROM lake_files)
SELECT path, uploads, content, coalesce(old.row_count, 0) AS rows_before, coalesce(new.row_count, 0) AS rows_after,
    coalesce(new.waits, 0) AS wait_sum
FROM {LIVE_FILES}
JOIN (SELECT path, count(*) AS uploads FROM every_upload GROUP BY path) USING (path)
LEFT JOIN (WITH lake_files AS {latest("every_upload", "path", "-upload_id")} {_ROWS_PER_FILE}) AS old USING (path)
LEFT JOIN ({_ROWS_PER_FILE}) AS new USING (path)
WHERE source = 'queue_times'"""
