"""DuckDB reference queries for the expected output of the data quality reports."""

from __future__ import annotations

from ridelake.functions.duckdb_sql import (
    BRONZE_PARKS,
    BRONZE_QUEUE,
    PARKS,
    READINGS,
    field,
    items,
)
from ridelake.plans.bronze.duckdb_sql import VALID_LINES, LINES, LIVE_FILES
from ridelake.plans.silver.duckdb_sql import PARKS_TABLE, park_elements, ride_elements

BAD_RECORDS = rf"""
FROM (
    SELECT path, 0::BIGINT AS line_no,
        CASE WHEN source = '' THEN 'stray_path' WHEN folder_time IS NULL THEN 'bad_folder_time'
            WHEN NOT regexp_matches(content, '\S') THEN 'empty_file' END AS problem
    FROM {LIVE_FILES}
    UNION ALL SELECT path, line_no, problem FROM {LINES} WHERE folder_time IS NOT NULL)
WHERE problem IS NOT NULL"""

UNKNOWN_FIELDS = f"""
WITH tops AS MATERIALIZED (
    SELECT IF(source = 'queue_times', 'snapshot', 'group') AS level, doc, uploaded_at FROM {VALID_LINES}),
lands AS (
    SELECT 'land' AS level, unnest({items(field("doc", "lands"))}) AS doc, uploaded_at
    FROM (FROM tops WHERE level = 'snapshot')),
objects AS (
    FROM tops UNION ALL FROM lands
    UNION ALL SELECT 'ride', unnest({items(field("doc", "rides"))}), uploaded_at
        FROM (FROM tops WHERE level = 'snapshot' UNION ALL FROM lands)
    UNION ALL SELECT 'park', unnest({items(field("doc", "parks"))}), uploaded_at FROM tops WHERE level = 'group'),
known(level, names) AS (VALUES
    ('snapshot', ['park_id', 'lands', 'rides']),
    ('land', ['id', 'name', 'rides']),
    ('ride', ['id', 'name', 'is_open', 'wait_time', 'last_updated']),
    ('group', ['id', 'name', 'parks']),
    ('park', ['id', 'name', 'continent', 'country', 'latitude', 'longitude', 'timezone']))
SELECT level, field_name, count(*) AS object_count, min(uploaded_at) AS first_seen, max(uploaded_at) AS last_seen
FROM (SELECT level, uploaded_at, unnest(list_distinct(json_keys(doc))) AS field_name FROM objects)
JOIN known USING (level)
WHERE NOT list_contains(names, field_name)
GROUP BY ALL"""

CAST_ERRORS = f"""
SELECT source, failure[1] AS column_name, failure[2] AS raw_value, count(*) AS row_count
FROM (
    SELECT 'queue_times' AS source, unnest(failures) AS failure FROM {ride_elements(BRONZE_QUEUE)}
    UNION ALL SELECT 'parks_metadata', unnest(failures) FROM {park_elements(BRONZE_PARKS)})
GROUP BY ALL"""

PARKS_COMPLETENESS = f"""
SELECT loaded_at::DATE AS day, company_id, count(*) AS row_count, count(DISTINCT park_id) AS park_count,
    count(*) - count(park_id) AS missing_id, count(*) FILTER (NOT has_coordinates) AS missing_coordinates,
    count(*) - count(timezone) AS missing_timezone,
    count(*) FILTER (has_coordinates AND (abs(latitude) > 90 OR abs(longitude) > 180)) AS off_globe,
    count(*) FILTER (has_coordinates AND has_timezone) / count(*) AS complete_share
FROM ({PARKS_TABLE}) GROUP BY ALL"""

RECONCILIATION = f"""
SELECT timestamp, park_id, count(*) FILTER (kind = 'line') AS bronze_rows,
    count(*) FILTER (kind = 'ride') AS bronze_rides, count(*) FILTER (kind = 'row') AS silver_rows,
    CASE WHEN bronze_rides = silver_rows THEN 'match' WHEN silver_rows = 0 THEN 'not_loaded'
        WHEN bronze_rows = 0 THEN 'no_source' ELSE 'count_differs' END AS status
FROM (
    SELECT timestamp, park_id, 'row' AS kind FROM {READINGS}
    UNION ALL SELECT folder_time, park_id, 'line' FROM {BRONZE_QUEUE}
    UNION ALL SELECT folder_time, park_id, 'ride' FROM {ride_elements(BRONZE_QUEUE)})
WHERE timestamp BETWEEN (SELECT min(folder_time) FROM {BRONZE_QUEUE}) AND (SELECT max(timestamp) FROM {READINGS})
GROUP BY 1, 2"""

DUPLICATE_KEYS = f"""
SELECT timestamp, park_id, land_id, ride_id, count(*) AS row_count,
    count(DISTINCT (land_name, ride_name, is_open, wait_time, last_updated)) AS variant_count,
    variant_count > 1 AS conflicting, min(wait_time) AS min_wait, max(wait_time) AS max_wait
FROM {READINGS} GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"""

UPLOAD_DELAYS = f"""
WITH minutes AS (SELECT folder_time, min(uploaded_at) AS first_upload FROM {BRONZE_QUEUE} GROUP BY ALL)
SELECT folder_time::DATE AS day, count(*) AS snapshot_rows, count(*) FILTER (delay > 300e6) AS late_rows,
    count(*) FILTER (overtaken) AS overtaken_rows, floor(max(delay) / 1e6)::BIGINT AS max_delay_seconds
FROM (
    SELECT folder_time, epoch_us(uploaded_at) - epoch_us(folder_time) AS delay,
        EXISTS (FROM minutes AS m WHERE m.folder_time >= b.folder_time
            AND m.first_upload <= b.uploaded_at - INTERVAL 5 MINUTES) AS overtaken
    FROM {BRONZE_QUEUE} AS b WHERE folder_time IS NOT NULL)
GROUP BY ALL"""

LOOKBACK_LOSSES = f"""
WITH uploads AS MATERIALIZED (SELECT folder_time, uploaded_at FROM {BRONZE_QUEUE} WHERE folder_time IS NOT NULL),
watermarks AS (SELECT DISTINCT uploaded_at, max(folder_time) OVER (ORDER BY uploaded_at) AS watermark FROM uploads)
SELECT lookback_minutes, count(*) AS snapshot_rows,
    count(*) FILTER (folder_time < watermark - to_minutes(lookback_minutes)) AS missed_rows,
    missed_rows / snapshot_rows AS missed_share
FROM (
    SELECT folder_time, watermark, unnest([0, 15, 60, 360, 1440, 10080]) AS lookback_minutes
    FROM uploads AS u ASOF LEFT JOIN watermarks AS w ON u.uploaded_at - INTERVAL 5 MINUTES >= w.uploaded_at)
GROUP BY 1"""

UNMATCHED_PARKS = f"""
WITH polled AS (SELECT timestamp::DATE AS day, park_id, count(*) AS row_count FROM {READINGS} GROUP BY ALL),
listed AS (SELECT loaded_at::DATE AS day, park_id, count(*) AS row_count FROM {PARKS} GROUP BY ALL)
FROM (
    SELECT day, park_id, 'not_listed' AS problem, row_count FROM polled ANTI JOIN listed USING (day, park_id)
    UNION ALL SELECT day, park_id, 'not_polled', row_count FROM listed ANTI JOIN polled USING (day, park_id))
WHERE park_id IS NOT NULL AND day IN (SELECT day FROM polled INTERSECT SELECT day FROM listed)"""

POLLING_GAPS = f"""
SELECT park_id, timestamp AS gap_start, lead(timestamp) OVER (PARTITION BY park_id ORDER BY timestamp) AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 300000000 - 1 AS missed_polls
FROM (SELECT DISTINCT park_id, timestamp FROM {READINGS} WHERE park_id IS NOT NULL)
QUALIFY gap_end >= gap_start + INTERVAL 10 MINUTES"""

FEED_FRESHNESS = f"""
SELECT park_id, timestamp::DATE AS day, count(*) AS row_count, count(*) - count(age) AS no_update_rows,
    count(*) FILTER (age > 1800) AS stale_rows, count(*) FILTER (age <= -60) AS future_rows,
    max(age) AS max_age_seconds, sum(age)::DOUBLE / nullif(count(age), 0) AS mean_age_seconds
FROM (SELECT *, floor((epoch_us(timestamp) - epoch_us(last_updated)) / 1e6)::BIGINT AS age FROM {READINGS})
WHERE park_id IS NOT NULL GROUP BY ALL"""
