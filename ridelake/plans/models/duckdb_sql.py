"""DuckDB reference queries for the expected output of the model jobs, excluding ML prediction columns."""

from __future__ import annotations

from ridelake.functions.duckdb_sql import RIDE_WAITS
from ridelake.plans.gold.duckdb_sql import MEAN_WAIT, RIDE_STATES

_BACKFITTING_CTES = ",".join(f"""
fit{iteration + 1} AS (
    SELECT *, avg(wait - ride_effect) OVER (PARTITION BY park_id, day) AS day_effect
    FROM (SELECT park_id, ride_id, day, wait, avg(wait - day_effect) OVER (PARTITION BY park_id, ride_id) AS ride_effect
        FROM fit{iteration}))""" for iteration in range(10))
ADJUSTED_DAILY_WAITS = f"""
WITH fit0 AS (
    SELECT park_id, ride_id, timestamp::DATE AS day, {MEAN_WAIT} AS wait, 0 AS day_effect
    FROM {RIDE_WAITS} GROUP BY ALL),{_BACKFITTING_CTES},
typical AS (
    SELECT park_id, avg(effect) AS typical_ride
    FROM (SELECT park_id, ride_id, first(ride_effect) AS effect FROM fit10 GROUP BY ALL) GROUP BY ALL)
SELECT park_id, day, count(*) AS rides, avg(wait) AS raw_wait, first(day_effect + typical_ride) AS adjusted_wait
FROM fit10 JOIN typical USING (park_id) GROUP BY ALL"""

HOURS_TO_FORECAST = f"""
WITH hours AS (
    SELECT park_id, ride_id, date_trunc('hour', timestamp) AS hour_start, {MEAN_WAIT} AS wait
    FROM {RIDE_WAITS} GROUP BY ALL)
SELECT park_id, ride_id, h.hour_start, h.wait AS actual_wait, p.wait AS previous_wait
FROM hours AS h JOIN hours AS p USING (park_id, ride_id)
WHERE h.hour_start = p.hour_start + INTERVAL 1 HOUR AND h.hour_start >= '2025-03-24'"""

CLOSURE_CASES = f"""
SELECT park_id, ride_id, timestamp,
    NOT bool_and(open) OVER (PARTITION BY park_id, ride_id ORDER BY timestamp
        RANGE BETWEEN CURRENT ROW AND INTERVAL 30 MINUTES FOLLOWING EXCLUDE CURRENT ROW) AS closes_soon
FROM {RIDE_STATES} QUALIFY open AND closes_soon IS NOT NULL AND timestamp >= '2025-03-24'"""

DEMAND_PROFILES = f"""
SELECT park_id, ride_id, count(*) FILTER (wait_time = 0) / count(*) AS none_share,
    count(*) FILTER (wait_time BETWEEN 1 AND 15) / count(*) AS short_share,
    count(*) FILTER (wait_time BETWEEN 16 AND 45) / count(*) AS medium_share,
    count(*) FILTER (wait_time > 45) / count(*) AS long_share
FROM {RIDE_WAITS} GROUP BY ALL HAVING count(*) >= 20"""
