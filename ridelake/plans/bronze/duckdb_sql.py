"""DuckDB reference queries for the expected results of the bronze jobs.

JSON string columns only need to be equal as parsed JSON. The file count after compaction is omitted.
"""

from __future__ import annotations

from ridelake.functions.duckdb_sql import (
    BRONZE_QUEUE,
    FOLDER_TIME,
    UPLOADS,
    try_parse_json,
    field,
    try_parse_integer,
    items,
    latest,
    scalar,
)

_PATH_PATTERN = (
    "^layer=bronze/source=(queue_times|parks_metadata)"
    "/year=([^/]+)/month=([^/]+)/day=([^/]+)/hour=([^/]+)/minute=([^/]+)/[^/]+[.]json$"
)

LIVE_FILES = f"""(
SELECT *, {FOLDER_TIME} AS folder_time
FROM (
    SELECT *, unnest(regexp_extract(path, '{_PATH_PATTERN}', ['source', 'year', 'month', 'day', 'hour', 'minute']))
    FROM {latest(UPLOADS, "path", "upload_id")}))"""

LINES = rf"""(
SELECT *, {try_parse_json("line")} AS doc,
    {try_parse_integer(f"IF(source = 'queue_times', {scalar('doc', 'park_id')}, {scalar('doc', 'id')})")} AS id,
    CASE WHEN doc IS NULL THEN 'malformed_json' WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(doc, IF(source = 'queue_times', '$.park_id', '$.id')) <> 'NULL' AND id IS NULL THEN 'bad_id'
    END AS problem
FROM (
    SELECT * EXCLUDE (content), unnest(string_split(content, chr(10))) AS line,
        generate_subscripts(string_split(content, chr(10)), 1) AS line_no
    FROM {LIVE_FILES} WHERE source <> '')
WHERE regexp_matches(line, '\S'))"""
VALID_LINES = f"(FROM {LINES} WHERE problem IS NULL)"


def _json_text(name: str) -> str:
    return f"nullif({field('doc', name)}::VARCHAR, 'null') AS {name}"


SNAPSHOT_LINES = f"""
SELECT id AS park_id, {_json_text("lands")}, {_json_text("rides")}, year, month, day, hour, minute,
    len({items(field("doc", "lands"))}) AS land_count, len({items(field("doc", "rides"))}) AS root_ride_count
FROM {VALID_LINES} WHERE source = 'queue_times'"""

GROUP_LINES = f"""
SELECT id, {scalar("doc", "name")} AS name, {_json_text("parks")}, year, month, day, hour, minute,
    len({items(field("doc", "parks"))}) AS park_count
FROM {VALID_LINES} WHERE source = 'parks_metadata'"""

ROWS_PER_DAY = f"""
SELECT source AS table_name, year, month, day, count(*) AS row_count, count(DISTINCT (hour, minute)) AS folder_count
FROM {VALID_LINES} GROUP BY ALL"""

COMPACTED_DAYS = f"""
SELECT source, day, day < max(day) OVER () AS compacted, source_files,
    coalesce(line_count, 0) AS line_count, coalesce(minute_count, 0) AS minute_count
FROM (SELECT source, folder_time::DATE AS day, count(*) AS source_files FROM {LIVE_FILES} GROUP BY 1, 2)
LEFT JOIN (
    SELECT source, folder_time::DATE AS day, count(*) AS line_count, count(DISTINCT folder_time) AS minute_count
    FROM {LINES} GROUP BY 1, 2) USING (source, day)
WHERE day IS NOT NULL"""

LATEST_SNAPSHOTS = f"""
SELECT folder_time AS timestamp, park_id, lands, rides, uploaded_at,
    (SELECT count(*) FROM {BRONZE_QUEUE} AS o
     WHERE o.park_id = b.park_id AND o.folder_time = b.folder_time AND o.uploaded_at < b.uploaded_at) AS replaced_rows
FROM {BRONZE_QUEUE} AS b
WHERE folder_time IS NOT NULL AND NOT EXISTS (
    FROM {BRONZE_QUEUE} AS o
    WHERE o.park_id = b.park_id AND o.folder_time = b.folder_time AND o.uploaded_at > b.uploaded_at)"""


def _external_table_query(
    table_name: str,
    path_pattern: str,
    partition_cols: list[str],
    integer_cols: list[str],
    extra_select: str,
) -> str:
    integer_partition_cols = [column for column in partition_cols if column != "source"]
    select_exprs = [
        f"{try_parse_integer(f'folders.{column}')} AS {column}"
        for column in integer_partition_cols
    ]
    select_exprs += [
        f"{try_parse_integer(scalar('doc', column))} AS {column}"
        for column in integer_cols
    ]
    predicates = [f"{column} IS NOT NULL" for column in integer_partition_cols]
    predicates += [
        f"({column} IS NOT NULL OR coalesce(json_type(doc, '$.{column}'), 'NULL') = 'NULL')"
        for column in integer_cols
    ]
    return f"""
SELECT '{table_name}' AS table_name, {", ".join(select_exprs)}{extra_select}
FROM (
    SELECT regexp_extract(path, '{path_pattern}', {partition_cols}) AS folders, {try_parse_json("line")} AS doc
    FROM (SELECT path, unnest(string_split(content, chr(10))) AS line FROM {LIVE_FILES}))
WHERE json_type(doc) = 'OBJECT' AND {" AND ".join(predicates)}"""


_HOUR_PARTITION_PATTERN = "year=([^/]+)/month=([^/]+)/day=([^/]+)/hour=([^/]+)"
_ALL_SOURCES = _external_table_query(
    "all_sources",
    f"^layer=bronze/source=([^/]+)/{_HOUR_PARTITION_PATTERN}/minute=([^/]+)/[^/]+[.]json$",
    ["source", "year", "month", "day", "hour", "minute"],
    ["park_id", "id"],
    f", folders.source AS source, {scalar('doc', 'name')} AS name",
)
_HOURLY_SNAPSHOTS = _external_table_query(
    "hourly_snapshots",
    f"^layer=bronze/source=queue_times/{_HOUR_PARTITION_PATTERN}/[^/]+[.]json$",
    ["year", "month", "day", "hour"],
    ["park_id"],
    "",
)
EXTERNAL_TABLES = f"""
SELECT table_name, source, year, month, day, hour, minute, park_id, id, name
FROM ({_ALL_SOURCES} UNION ALL BY NAME {_HOURLY_SNAPSHOTS})"""
