"""DuckDB reference queries defining the expected output of the gold jobs, written for clarity rather than scale."""

from __future__ import annotations

from zoneinfo import available_timezones

from ridelake.functions.duckdb_sql import (
    PARK_WAITS,
    PARKS,
    READINGS,
    REQUESTS,
    RIDE_READINGS,
    RIDE_WAITS,
    order_desc_nulls_last,
    latest,
)
from ridelake.plans.silver.duckdb_sql import (
    QUEUE_TABLE,
    watermark_predicate,
    queue_rows,
)

MEAN_WAIT = "sum(wait_time)::DOUBLE / count(*)"
PARK_ATTRIBUTES = (
    "company_id",
    "company_name",
    "park_name",
    "continent",
    "country",
    "latitude",
    "longitude",
    "timezone",
)

_ATTRIBUTE_COLUMNS = ", ".join(PARK_ATTRIBUTES)
_KNOWN_PARKS = f"(FROM {PARKS} WHERE park_id IS NOT NULL)"


def latest_per_park(condition: str, *columns: str) -> str:
    return latest(
        f"(FROM {_KNOWN_PARKS} WHERE {condition})", "park_id", "loaded_at", *columns
    )


CURRENT_PARKS = f"""
SELECT park_id, {_ATTRIBUTE_COLUMNS}, first_seen, loaded_at AS last_seen, load_count,
    loaded_at = (SELECT max(loaded_at) FROM {PARKS}) AS is_listed
FROM {latest_per_park("true", *PARK_ATTRIBUTES)}
JOIN (SELECT park_id, min(loaded_at) AS first_seen, count(DISTINCT loaded_at) AS load_count FROM {PARKS} GROUP BY ALL)
USING (park_id)"""

PARK_VERSIONS = f"""
SELECT park_id, version, {_ATTRIBUTE_COLUMNS}, min(loaded_at) AS valid_from,
    lead(min(loaded_at)) OVER (PARTITION BY park_id ORDER BY version) AS valid_to, count(*) AS load_count
FROM (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY park_id ORDER BY loaded_at) AS version
    FROM (
        SELECT *, row({_ATTRIBUTE_COLUMNS})
            IS DISTINCT FROM lag(row({_ATTRIBUTE_COLUMNS})) OVER (PARTITION BY park_id ORDER BY loaded_at) AS changed
        FROM {latest(_KNOWN_PARKS, "park_id, loaded_at", *PARK_ATTRIBUTES)}))
GROUP BY park_id, version, {_ATTRIBUTE_COLUMNS}"""

LIST_CHANGES = f"""
WITH loads AS (
    SELECT loaded_at, coalesce(list(DISTINCT park_id) FILTER (park_id IS NOT NULL), []) AS ids
    FROM {PARKS} GROUP BY ALL),
steps AS (
    SELECT *, lag(loaded_at) OVER w AS previous_loaded_at, lag(ids) OVER w AS previous_ids
    FROM loads WINDOW w AS (ORDER BY loaded_at) QUALIFY previous_loaded_at IS NOT NULL)
SELECT loaded_at, park_id, previous_loaded_at, IF(list_contains(ids, park_id), 'added', 'removed') AS change
FROM (SELECT *, unnest(ids || previous_ids) AS park_id FROM steps)
WHERE list_contains(ids, park_id) <> list_contains(previous_ids, park_id)"""

READINGS_WITH_PARK = f"""
SELECT timestamp, r.park_id, ride_id, is_open, wait_time, loaded_at, company_id, park_name, country, timezone
FROM {READINGS} AS r
ASOF LEFT JOIN {latest(_KNOWN_PARKS, "park_id, loaded_at", "company_id", "park_name", "country", "timezone")} AS p
ON r.park_id = p.park_id AND r.timestamp >= p.loaded_at"""

REQUESTED_WAITS = f"""
SELECT request_id, q.park_id, snapshot_time, coalesce(open_rides, 0) AS open_rides, max_wait
FROM (FROM {REQUESTS} LEFT JOIN {latest(_KNOWN_PARKS, "park_name", "loaded_at", "park_id")} USING (park_name)) AS q
ASOF LEFT JOIN (
    SELECT park_id, timestamp AS snapshot_time, count(DISTINCT ride_id) FILTER (is_open) AS open_rides,
        max(wait_time) FILTER (is_open AND wait_time >= 0) AS max_wait
    FROM {READINGS} GROUP BY ALL) AS s
ON q.park_id = s.park_id AND q.requested_at >= s.snapshot_time"""

_LATEST_LAND = order_desc_nulls_last("timestamp", "land_id", "land_name")
RIDE_CATALOGUE = f"""
SELECT park_id, ride_id,
    first(ride_name ORDER BY {order_desc_nulls_last("timestamp", "ride_name")}) FILTER (ride_name IS NOT NULL) AS ride_name,
    first(land_id ORDER BY {_LATEST_LAND}) AS land_id, first(land_name ORDER BY {_LATEST_LAND}) AS land_name,
    min(timestamp) AS first_seen, max(timestamp) AS last_seen, max(timestamp) FILTER (is_open) AS last_open,
    count(DISTINCT ride_name) AS name_count,
    max(timestamp) = max(max(timestamp)) OVER (PARTITION BY park_id) AS in_latest_snapshot
FROM {RIDE_READINGS} GROUP BY park_id, ride_id"""

CANONICAL_RIDE_IDS = f"""
WITH RECURSIVE names AS (
    SELECT park_id, ride_id, ride_name, min(timestamp) AS since, max(timestamp) AS until
    FROM {RIDE_READINGS} GROUP BY ALL),
reach(park_id, ride_id, other) AS (
    SELECT park_id, ride_id, ride_id FROM names
    UNION
    SELECT r.park_id, r.ride_id, b.ride_id FROM reach AS r
    JOIN names AS a ON a.park_id = r.park_id AND a.ride_id = r.other AND a.ride_name <> ''
    JOIN names AS b ON b.park_id = r.park_id AND b.ride_name = a.ride_name)
SELECT r.park_id, r.ride_id, min(other) AS lasting_ride_id, count(DISTINCT other) AS id_count,
    min(since) AS first_seen, max(until) AS last_seen
FROM reach AS r JOIN names AS n ON n.park_id = r.park_id AND n.ride_id = r.other GROUP BY ALL"""

DAILY_PARK_TOTALS = f"""
SELECT park_id, timestamp::DATE AS day, count(DISTINCT timestamp) AS snapshots, count(DISTINCT ride_id) AS rides,
    count(*) AS readings, count(*) FILTER (is_open) AS open_readings,
    sum(posted)::DOUBLE / nullif(count(posted), 0) AS mean_wait, max(posted) AS max_wait,
    count(*) FILTER (wait_time_category = 'None') AS none_count,
    count(*) FILTER (wait_time_category = 'Short') AS short_count,
    count(*) FILTER (wait_time_category = 'Medium') AS medium_count,
    count(*) FILTER (wait_time_category = 'Long') AS long_count,
    count(*) FILTER (wait_time_category = 'Unknown') AS unknown_count
FROM (SELECT *, IF(is_open AND wait_time >= 0, wait_time, NULL) AS posted FROM ({QUEUE_TABLE}))
WHERE park_id IS NOT NULL GROUP BY ALL"""

HOURLY_RIDE_WAITS = f"""
SELECT park_id, ride_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS readings, {MEAN_WAIT} AS mean_wait,
    min(wait_time) AS min_wait, max(wait_time) AS max_wait, count(*) FILTER (wait_time > 45) AS long_readings
FROM (FROM {READINGS} UNION ALL BY NAME {queue_rows(condition=watermark_predicate("timestamp", READINGS))})
WHERE park_id IS NOT NULL AND ride_id IS NOT NULL AND is_open AND wait_time >= 0 GROUP BY ALL"""

GEOGRAPHY_ROLLUP = f"""
SELECT CASE WHEN park_id IS NOT NULL THEN 'park' WHEN country IS NOT NULL THEN 'country'
        WHEN continent IS NOT NULL THEN 'continent' ELSE 'all' END AS level,
    continent, country, park_id, count(DISTINCT park_id) AS parks, count(*) AS readings, {MEAN_WAIT} AS mean_wait,
    max(wait_time) AS max_wait, count(*) FILTER (wait_time > 45) / count(*) AS long_share
FROM (
    SELECT park_id, wait_time, coalesce(continent, 'Unknown') AS continent, coalesce(country, 'Unknown') AS country
    FROM {PARK_WAITS} LEFT JOIN {latest_per_park("true", "continent", "country")} USING (park_id))
GROUP BY ROLLUP (continent, country, park_id) HAVING count(*) > 0"""

OWNER_TOTALS = f"""
SELECT company_id, timestamp::DATE AS day, count(DISTINCT park_id) AS parks, count(*) AS readings,
    {MEAN_WAIT} AS mean_wait, count(*) FILTER (wait_time > 45) / count(*) AS long_share
FROM ({READINGS_WITH_PARK}) WHERE park_id IS NOT NULL AND is_open AND wait_time >= 0 GROUP BY 1, 2"""

LONGEST_WAITS_BY_WEEK = f"""
SELECT park_id, week_start,
    (row_number() OVER (PARTITION BY park_id, week_start ORDER BY mean_wait DESC, ride_id))::INT AS rank,
    ride_id, readings, mean_wait
FROM (
    SELECT park_id, date_trunc('week', timestamp)::DATE AS week_start, ride_id, count(*) AS readings,
        {MEAN_WAIT} AS mean_wait
    FROM {RIDE_WAITS} GROUP BY ALL HAVING count(*) >= 12)
QUALIFY rank <= 5"""

EXACT_PERCENTILES = f"""
SELECT park_id, ride_id, len(waits) AS readings, waits[(readings * 50 + 99) // 100] AS p50,
    waits[(readings * 90 + 99) // 100] AS p90, waits[(readings * 99 + 99) // 100] AS p99, waits[-1] AS max_wait
FROM (SELECT park_id, ride_id, list(wait_time ORDER BY wait_time) AS waits FROM {RIDE_WAITS} GROUP BY ALL)"""

CROWD_LEVELS = f"""
WITH days AS (
    SELECT park_id, timestamp::DATE AS day, count(*) AS readings, {MEAN_WAIT} AS mean_wait
    FROM {PARK_WAITS} GROUP BY ALL)
SELECT d.*, ceil(10 * count(*) FILTER (o.mean_wait <= d.mean_wait) / count(*))::INT AS crowd_level,
    max(o.mean_wait) FILTER (o.day = d.day - 7) AS week_before_mean
FROM days AS d JOIN days AS o USING (park_id) GROUP BY ALL"""

_IANA_NAMES = ", ".join(
    f"'{name}'" for name in sorted(available_timezones() - {"Factory", "localtime"})
)
_ZONES = f"""(
SELECT park_id, timezone AS zone FROM {latest_per_park("timezone IS NOT NULL", "timezone")}
WHERE timezone IN ({_IANA_NAMES}))"""
_WITH_LOCAL_TIME = f"""(
SELECT *, timezone(coalesce(zone, 'UTC'), timezone('UTC', timestamp)) AS local
FROM {RIDE_READINGS} LEFT JOIN {_ZONES} USING (park_id) WHERE is_open)"""

HOURLY_PROFILE = f"""
SELECT *, row_number() OVER (PARTITION BY park_id, ride_id, weekday ORDER BY mean_wait, local_hour) = 1 AS is_quietest
FROM (
    SELECT park_id, ride_id, isodow(local)::INT AS weekday, hour(local)::INT AS local_hour, count(*) AS readings,
        {MEAN_WAIT} AS mean_wait
    FROM {_WITH_LOCAL_TIME} WHERE zone IS NOT NULL AND wait_time >= 0 GROUP BY ALL)"""

OPENING_HOURS = f"""
SELECT park_id, local::DATE AS local_day, coalesce(zone, 'UTC') AS zone,
    min(timestamp) AS first_open, max(timestamp) AS last_open,
    strftime(arg_min(local, timestamp), '%H:%M') AS opens_local,
    strftime(arg_max(local, timestamp), '%H:%M') AS closes_local, max(rides) AS peak_open_rides
FROM (SELECT park_id, zone, timestamp, local, count(DISTINCT ride_id) AS rides FROM {_WITH_LOCAL_TIME} GROUP BY ALL)
GROUP BY 1, 2, 3"""

RIDE_STATES = f"""(
SELECT park_id, ride_id, timestamp, bool_or(is_open) AS open, max(wait_time) FILTER (is_open AND wait_time >= 0) AS wait
FROM {RIDE_READINGS} WHERE is_open IS NOT NULL GROUP BY ALL)"""
RIDE_WINDOW = "WINDOW ride AS (PARTITION BY park_id, ride_id ORDER BY timestamp)"

CLOSURE_EPISODES = f"""
WITH linked AS (
    SELECT *, IF(lag(timestamp) OVER ride >= timestamp - INTERVAL 15 MINUTES, lag(open) OVER ride, NULL) AS was_open,
        IF(lead(timestamp) OVER ride <= timestamp + INTERVAL 15 MINUTES AND lead(open) OVER ride,
            lead(timestamp) OVER ride, NULL) AS opens_at
    FROM {RIDE_STATES} {RIDE_WINDOW}),
numbered AS (
    SELECT *, count(*) FILTER (was_open IS NOT FALSE) OVER ride AS episode FROM linked WHERE NOT open {RIDE_WINDOW})
SELECT park_id, ride_id, min(timestamp) AS closed_from, max(timestamp) AS closed_until, count(*) AS readings,
    bool_or(was_open IS TRUE) AS was_open_before, max(opens_at) AS reopened_at,
    (epoch_us(reopened_at) - epoch_us(closed_from)) // 60000000 AS down_minutes
FROM numbered GROUP BY park_id, ride_id, episode"""

DAILY_UPTIME = f"""
SELECT park_id, ride_id, timestamp::DATE AS day, sum(seconds)::BIGINT AS observed_seconds,
    sum(IF(open, seconds, 0))::BIGINT AS open_seconds, open_seconds / nullif(observed_seconds, 0) AS uptime,
    sum(wait::DOUBLE * seconds) / nullif(sum(seconds) FILTER (wait IS NOT NULL), 0) AS weighted_wait
FROM (
    SELECT *, least(300, (epoch_us(lead(timestamp) OVER ride) - epoch_us(timestamp)) // 1000000) AS seconds
    FROM {RIDE_STATES} {RIDE_WINDOW})
GROUP BY 1, 2, 3"""

MASS_CLOSURES = f"""
WITH states AS {RIDE_STATES},
snapshots AS (
    SELECT park_id, timestamp, count(*) FILTER (open) AS open_now,
        lag(timestamp) OVER (PARTITION BY park_id ORDER BY timestamp) AS previous_time
    FROM states GROUP BY park_id, timestamp)
SELECT s.park_id, s.timestamp, previous_time, count(*) AS open_before, count(*) FILTER (NOT n.open) AS newly_closed,
    open_now
FROM snapshots AS s
JOIN states AS p ON p.park_id = s.park_id AND p.timestamp = s.previous_time AND p.open
LEFT JOIN states AS n ON n.park_id = s.park_id AND n.timestamp = s.timestamp AND n.ride_id = p.ride_id
WHERE previous_time >= s.timestamp - INTERVAL 15 MINUTES
GROUP BY ALL HAVING newly_closed >= 3 AND newly_closed >= open_before / 2"""

FIVE_MINUTE_GRID = f"""
WITH picked AS {latest(RIDE_READINGS, "park_id, ride_id, timestamp", "is_open", "wait_time")},
grid AS (
    SELECT DISTINCT park_id, ride_id, time_bucket(INTERVAL 5 MINUTES, timestamp) + to_minutes(5 * ahead) AS grid_time
    FROM (SELECT *, unnest(range(7)) AS ahead FROM picked))
SELECT g.*, timestamp AS reading_time, is_open, wait_time, timestamp <= grid_time - INTERVAL 5 MINUTES AS filled
FROM grid AS g ASOF JOIN picked AS p ON g.park_id = p.park_id AND g.ride_id = p.ride_id AND g.grid_time >= p.timestamp
WHERE timestamp > grid_time - INTERVAL 30 MINUTES"""

SPIKES = f"""
SELECT park_id, ride_id, timestamp, wait_time, baseline_readings, total::DOUBLE / baseline_readings AS baseline_mean
FROM (
    SELECT *, count(*) OVER past AS baseline_readings, sum(wait_time) OVER past AS total
    FROM (SELECT park_id, ride_id, timestamp, max(wait_time) AS wait_time FROM {RIDE_WAITS} GROUP BY ALL)
    WINDOW past AS (PARTITION BY park_id, ride_id ORDER BY timestamp
        RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND CURRENT ROW EXCLUDE CURRENT ROW))
WHERE baseline_readings >= 3
    AND wait_time::HUGEINT * baseline_readings >= greatest(2 * total, total + 30 * baseline_readings)"""

LAND_CORRELATIONS = f"""
WITH hours AS (
    SELECT park_id, land_id, ride_id, date_trunc('hour', timestamp) AS hour_start, {MEAN_WAIT} AS wait
    FROM {RIDE_WAITS} GROUP BY ALL)
SELECT park_id, land_id, a.ride_id AS ride_a, b.ride_id AS ride_b, count(*) AS shared_hours,
    IF(count(DISTINCT a.wait) > 1 AND count(DISTINCT b.wait) > 1, corr(a.wait, b.wait), NULL) AS correlation
FROM hours AS a JOIN hours AS b USING (park_id, land_id, hour_start)
WHERE a.ride_id < b.ride_id GROUP BY ALL HAVING count(*) >= 6"""

_PARK_COORDINATES = latest_per_park(
    "abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)",
    "latitude",
    "longitude",
)
_DISTANCES = f"""(
SELECT a.park_id, b.park_id AS neighbour_id,
    2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude))
        * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
FROM {_PARK_COORDINATES} AS a JOIN {_PARK_COORDINATES} AS b ON a.park_id <> b.park_id)"""

NEAREST_PARKS = f"""
SELECT park_id, (row_number() OVER (PARTITION BY park_id ORDER BY distance_km, neighbour_id))::INT AS rank,
    neighbour_id, distance_km, neighbour_mean_wait
FROM {_DISTANCES}
LEFT JOIN (SELECT park_id AS neighbour_id, {MEAN_WAIT} AS neighbour_mean_wait FROM {PARK_WAITS} GROUP BY ALL)
USING (neighbour_id)
WHERE distance_km <= 50 QUALIFY rank <= 3"""

RESORTS = f"""
WITH RECURSIVE links AS MATERIALIZED (FROM {_DISTANCES} WHERE distance_km <= 5),
reach(park_id, other) AS (
    SELECT park_id, park_id FROM {_PARK_COORDINATES}
    UNION SELECT r.park_id, l.neighbour_id FROM reach AS r JOIN links AS l ON l.park_id = r.other)
SELECT park_id, min(other) AS resort_id, count(*) AS resort_size FROM reach GROUP BY ALL"""

# Exact reference values for the sketch-based estimates.
DISTINCT_RIDES = f"""
SELECT level, date_trunc(level, timestamp)::DATE AS period_start, count(*) AS row_count,
    count(DISTINCT (park_id, ride_id)) AS rides,
    count(DISTINCT (park_id, ride_id, last_updated)) FILTER (last_updated IS NOT NULL) AS updates
FROM (SELECT *, unnest(['day', 'week']) AS level FROM {RIDE_READINGS}) GROUP BY ALL"""
LONG_WAITS_PER_PARK = f"SELECT park_id, count(*) AS long_readings FROM {PARK_WAITS} WHERE wait_time > 45 GROUP BY ALL"
SORTED_WAITS_PER_PARK = f"SELECT park_id, list(wait_time ORDER BY wait_time) AS waits FROM {PARK_WAITS} GROUP BY ALL"
