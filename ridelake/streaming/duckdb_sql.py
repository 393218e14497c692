"""DuckDB batch queries that define the expected final output of the streaming jobs."""

from __future__ import annotations

from ridelake.functions.duckdb_sql import (
    BRONZE_QUEUE,
    CATEGORY,
    FOLDER_TIME,
    PARK_WAITS,
    RIDE_READINGS,
    RIDE_WAITS,
    latest,
)
from ridelake.plans.bronze.duckdb_sql import SNAPSHOT_LINES
from ridelake.plans.gold.duckdb_sql import (
    MEAN_WAIT,
    RIDE_WINDOW,
    PARK_ATTRIBUTES,
    latest_per_park,
)
from ridelake.plans.ingest.duckdb_sql import (
    LANDING_LISTS,
    PARK_LIST_RESPONSES,
    VALID_SNAPSHOTS,
    listed_parks,
    latest_per_file,
)
from ridelake.plans.silver.duckdb_sql import PARKS_TABLE, queue_rows

FILLED_SLOTS = f"""
SELECT source, folder_time, file_name, response_id, record_count
FROM {latest_per_file(f"({LANDING_LISTS} UNION ALL {VALID_SNAPSHOTS})")} WHERE record_count > 0"""

QUEUE_FROM_LAKE = queue_rows(
    f"(SELECT *, {FOLDER_TIME} AS folder_time FROM ({SNAPSHOT_LINES}))"
)

QUEUE_OF_LATEST_UPLOADS = queue_rows(
    f"""(
FROM {BRONZE_QUEUE}
QUALIFY park_id IS NULL OR uploaded_at = max(uploaded_at) OVER (PARTITION BY park_id, folder_time))"""
)

LATEST_PARK_ROWS = f"FROM {latest(f'({PARKS_TABLE} AND park_id IS NOT NULL)', 'park_id', 'loaded_at', *PARK_ATTRIBUTES)}"

DISTINCT_UPDATES = f"""
SELECT DISTINCT park_id, ride_id, last_updated, is_open, wait_time, {CATEGORY} AS wait_time_category
FROM {RIDE_READINGS} WHERE last_updated IS NOT NULL"""

SLIDING_HOURS = f"""
SELECT park_id, time_bucket(INTERVAL 15 MINUTES, timestamp) - to_minutes(back) AS window_start, park_name,
    count(*) AS readings, {MEAN_WAIT} AS mean_wait, max(wait_time) AS max_wait
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {PARK_WAITS})
LEFT JOIN {latest_per_park("park_name IS NOT NULL", "park_name")} USING (park_id) GROUP BY ALL"""

RIDE_BOARD = f"""
SELECT park_id, ride_id, timestamp, ride_name, is_open, wait_time, {CATEGORY} AS wait_time_category, last_updated
FROM {latest(RIDE_READINGS, "park_id, ride_id", "timestamp", "last_updated", "is_open", "wait_time", "ride_name")}"""

LONG_WAIT_ALERTS = f"""
SELECT park_id, ride_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, max(wait_time) AS peak_wait,
    count(*) AS readings
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER ride AS spell
    FROM (
        SELECT *, timestamp > lag(timestamp) OVER ride + INTERVAL 15 MINUTES AS after_pause
        FROM {RIDE_WAITS} WHERE wait_time > 45 {RIDE_WINDOW})
    {RIDE_WINDOW})
GROUP BY park_id, ride_id, spell HAVING ended_at >= started_at + INTERVAL 30 MINUTES"""

MISSING_SNAPSHOTS = f"""
SELECT DISTINCT response_id AS list_response_id, listed_id AS park_id, run_id, fetched_at AS listed_at
FROM {listed_parks(PARK_LIST_RESPONSES)} AS l
ANTI JOIN {VALID_SNAPSHOTS} AS s ON s.run_id = l.run_id AND s.park_id = l.listed_id
    AND s.fetched_at BETWEEN l.fetched_at AND l.fetched_at + INTERVAL 5 MINUTES"""
