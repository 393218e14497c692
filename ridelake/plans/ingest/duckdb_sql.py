"""DuckDB reference queries for the ingest jobs. ``record`` values only need to match as parsed JSON."""

from __future__ import annotations

from ridelake.functions.duckdb_sql import (
    RESPONSES,
    try_parse_json,
    field,
    try_parse_integer,
    items,
    latest,
    scalar,
)
from ridelake.plans.silver.duckdb_sql import queue_rows

CLASSIFIED_RESPONSES = f"""(
SELECT *, date_trunc('minute', fetched_at) AS folder_time,
    IF(source = 'queue_times', 'park_' || park_id || '.json', 'parks_list.json') AS file_name,
    CASE WHEN error IS NULL AND status BETWEEN 200 AND 299 THEN {try_parse_json("body")} END AS doc,
    json_type(doc) AS kind,
    (CASE kind WHEN 'OBJECT' THEN 1 WHEN 'ARRAY' THEN json_array_length(doc) ELSE 0 END)::BIGINT AS record_count,
    CASE WHEN source = 'queue_times' AND status = 404 THEN 'skipped'
        WHEN record_count > 0 THEN 'landed'
        WHEN json(doc)::VARCHAR IN ('[]', 'null', 'false', '""') OR try_cast(doc::VARCHAR AS DOUBLE) = 0 THEN 'empty'
        ELSE 'failed' END AS outcome
FROM {RESPONSES})"""

OUTCOMES = f"SELECT response_id, source, park_id, outcome, record_count FROM {CLASSIFIED_RESPONSES}"

HOURLY_HEALTH = f"""
SELECT source, date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
    count(*) FILTER (outcome = 'landed') AS landed, count(*) FILTER (outcome = 'empty') AS empty,
    count(*) FILTER (outcome = 'skipped') AS skipped, count(*) FILTER (outcome = 'failed') AS failed,
    count(*) FILTER (attempts > 1) AS retried, count(DISTINCT park_id) FILTER (outcome = 'failed') AS failed_parks,
    landed / responses AS landed_share
FROM {CLASSIFIED_RESPONSES} GROUP BY 1, 2"""

FAILURE_STREAKS = f"""
SELECT park_id, last_landed, min(fetched_at) AS failing_since, count(*) AS fetches,
    count(*) FILTER (outcome = 'empty') AS empty, count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (outcome = 'failed') AS failed
FROM (
    SELECT *, max(fetched_at) FILTER (outcome = 'landed') OVER (PARTITION BY park_id) AS last_landed
    FROM {CLASSIFIED_RESPONSES} WHERE source = 'queue_times' AND park_id IS NOT NULL)
WHERE fetched_at > coalesce(last_landed, '-infinity') GROUP BY 1, 2"""

PARK_LIST_RESPONSES = f"(FROM {CLASSIFIED_RESPONSES} WHERE source = 'parks_metadata')"
_RUN_LISTS = f"(FROM {latest(PARK_LIST_RESPONSES, 'run_id', 'response_id')} WHERE kind = 'ARRAY' AND record_count > 0)"


def listed_parks(park_lists: str) -> str:
    """Build SQL for one row per park id in ``park_lists``, with its group index and its index within the group."""
    return f"""(
    SELECT *, {try_parse_integer(scalar("park", "id"))} AS listed_id
    FROM (
        SELECT * EXCLUDE (members), unnest(members) AS park, generate_subscripts(members, 1) AS park_no
        FROM (
            SELECT *, NOT json_exists(company, '$.parks') AS standalone,
                IF(standalone, [company], {items(field("company", "parks"))}) AS members
            FROM (
                SELECT run_id, response_id, fetched_at,
                    unnest({items("doc")}) AS company, generate_subscripts({items("doc")}, 1) AS group_no
                FROM {park_lists})))
    WHERE listed_id IS NOT NULL)"""


PARK_IDS = f"""
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY group_no, park_no) AS position, listed_id AS park_id,
    coalesce({scalar("company", "name")}, 'Unknown Group') AS group_name, standalone
FROM {listed_parks(_RUN_LISTS)}"""

_NAMED_PARKS = f"""(
SELECT *, {scalar("park", "name")} AS park_name FROM {listed_parks(PARK_LIST_RESPONSES)}
WHERE NOT standalone AND json_type(park, '$.name') = 'VARCHAR')"""
RESOLVED_NAMES = f"""
SELECT request_id, park_name, listed_id AS park_id, listed_id IS NOT NULL AS found
FROM park_requests
LEFT JOIN {latest(_NAMED_PARKS, "park_name", "fetched_at", "response_id", "group_no", "park_no")} USING (park_name)"""

VALID_SNAPSHOTS = f"(FROM {CLASSIFIED_RESPONSES} WHERE source = 'queue_times' AND park_id IS NOT NULL AND outcome = 'landed')"

RUN_TIMES = f"""
WITH runs AS (
    SELECT run_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
        count(DISTINCT date_trunc('minute', fetched_at)) AS minute_folders
    FROM {RESPONSES} GROUP BY 1)
SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS seconds, seconds >= 300 AS overran,
    EXISTS (FROM runs AS o WHERE o.started_at < r.started_at AND r.started_at < o.ended_at) AS overlaps_earlier
FROM runs AS r"""

RUN_SUMMARY = f"""
SELECT run_id, started_at, count(park_id) AS parks_found,
    coalesce(string_agg(park_id, ',' ORDER BY position) FILTER (position <= 5), '') AS sample_ids,
    count(valid) AS valid_snapshots,
    CASE WHEN count(usable) = 0 THEN 'no_list' WHEN count(valid) = 0 THEN 'no_valid_snapshot' ELSE 'transform' END
        AS outcome
FROM (SELECT run_id, min(fetched_at) AS started_at FROM {RESPONSES} GROUP BY ALL)
LEFT JOIN (SELECT run_id, true AS usable FROM {_RUN_LISTS}) USING (run_id)
LEFT JOIN ({PARK_IDS}) USING (run_id)
LEFT JOIN (SELECT DISTINCT run_id, park_id, true AS valid FROM {VALID_SNAPSHOTS}) USING (run_id, park_id)
GROUP BY run_id, started_at"""


def latest_per_file(responses: str) -> str:
    return latest(
        responses, "source, folder_time, file_name", "fetched_at", "response_id"
    )


def _records(responses: str) -> str:
    enriched_doc = "IF(source = 'queue_times', json_merge_patch(doc, json_object('park_id', park_id)), doc)"
    return f"""(
    SELECT folder_time, file_name, coalesce(unnest(IF(kind = 'OBJECT', [{enriched_doc}], {items("doc")})), 'null') AS record
    FROM {latest_per_file(responses)})"""


_PARTITION_VALUES = """strftime(folder_time, '%Y') AS year, strftime(folder_time, '%m') AS month,
    strftime(folder_time, '%d') AS day, strftime(folder_time, '%H') AS hour, strftime(folder_time, '%M') AS minute"""

LANDING_LISTS = f"(FROM {PARK_LIST_RESPONSES} WHERE kind IN ('OBJECT', 'ARRAY'))"
LANDED_GROUPS = f"""
SELECT {_PARTITION_VALUES}, {try_parse_integer(scalar("record", "id"))} AS company_id, {scalar("record", "name")} AS company_name,
    len({items(field("record", "parks"))}) AS park_count, record::VARCHAR AS record
FROM {_records(LANDING_LISTS)}"""

LANDED_SNAPSHOTS = f"""
SELECT {_PARTITION_VALUES}, file_name, {try_parse_integer(scalar("record", "park_id"))} AS park_id,
    len({items(field("record", "lands"))}) AS land_count, len({items(field("record", "rides"))}) AS root_ride_count,
    record::VARCHAR AS record
FROM {_records(VALID_SNAPSHOTS)}"""

QUEUE_FROM_RESPONSES = queue_rows(f"""(
SELECT folder_time, {_PARTITION_VALUES}, {try_parse_integer(scalar("record", "park_id"))} AS park_id,
    {field("record", "lands")}::VARCHAR AS lands, {field("record", "rides")}::VARCHAR AS rides
FROM {_records(f"(FROM {VALID_SNAPSHOTS} SEMI JOIN ({PARK_IDS}) USING (run_id, park_id))")}
WHERE coalesce(json_type(record, '$.park_id'), 'NULL') = 'NULL'
    OR {try_parse_integer(scalar("record", "park_id"))} IS NOT NULL)""")
