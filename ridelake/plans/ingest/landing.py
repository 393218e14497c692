"""Store fetched responses in the lake as JSON lines.

Each response maps to a *file key*: its source, the UTC minute of the fetch and a file name, ``parks_list.json`` or
``park_<id>.json``. Each key identifies one lake file, which stores the most recently fetched response regardless of
landing order. The files do not contain fetch timestamps, so a separate landing log table tracks them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_part,
    expr,
    format_string,
    lit,
    struct,
    when,
)

from ridelake.functions import json_sql
from ridelake.functions.clock import MINUTE, period_start, to_local_time
from ridelake.functions.records import INTEGER, RecordSchema
from ridelake.functions.sql_text import literal
from ridelake.operators.keyed import greatest_per_key, null_safe_join
from ridelake.plans.ingest.responses import (
    IS_SUCCESSFUL,
    IS_ARRAY,
    IS_OBJECT,
    IS_WELL_FORMED,
    IS_SNAPSHOT_CANDIDATE,
)
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset
from ridelake.sources.day_table import DayTable, TableLayout, JobProgress
from ridelake.sources.feed import GROUP, PARKS_SOURCE, QUEUE_SOURCE, SNAPSHOT_SHAPE
from ridelake.sources.lake import FOLDER_COLUMNS, BRONZE_LAYER, Lake
from ridelake.sources.workspace import new_workspace

FILE_KEY = ("source", "folder_time", "file_name")
LANDING_LOG_LAYOUT = TableLayout(
    "source STRING, folder_time TIMESTAMP, file_name STRING, fetched_at TIMESTAMP, response_id BIGINT",
    partition_by="folder_time",
)

# File name expression and path template for bronze files.
_FILE_NAME = f"IF(source = '{PARKS_SOURCE}', 'parks_list.json', format_string('park_%s.json', park_id))"
_PATH_TEMPLATE = (
    f"{BRONZE_LAYER}/source=%s/year=%d/month=%02d/day=%02d/hour=%02d/minute=%02d/%s"
)


def get_landing_log(lake: Lake) -> DayTable:
    """Return the table that logs every response written to a lake file."""
    return DayTable(lake.spark, lake.home.path("slots"), LANDING_LOG_LAYOUT)


def get_latest_per_file(log_entries: DataFrame) -> DataFrame:
    """Return the latest landing log entry for each file (see ``get_landing_log``)."""
    return greatest_per_key(log_entries, FILE_KEY, ["fetched_at", "response_id"])


def select_landing_candidates(responses: DataFrame) -> DataFrame:
    """Select responses eligible for landing, including empty park lists but not empty snapshots or failures."""
    is_list_candidate = f"(source = '{PARKS_SOURCE}' AND {IS_SUCCESSFUL} AND ({IS_OBJECT} OR {IS_ARRAY}))"
    return responses.filter(
        f"({is_list_candidate} OR {IS_SNAPSHOT_CANDIDATE}) AND {IS_WELL_FORMED}"
    )


def _prepend_json_field(field: str, record: str) -> str:
    """Build SQL that prepends the text ``field`` to the JSON object ``record``, unless ``field`` is null."""
    is_empty = f"{record} RLIKE " + literal(r"^\s*\{\s*\}")
    rest = f"substr({record}, instr({record}, '{{') + 1)"
    return f"coalesce(concat('{{', {field}, IF({is_empty}, '', ','), {rest}), {record})"


def _object_line() -> str:
    """Build SQL for an object body as one line with ``stamp`` added. Parse it only if it may contain a park id."""
    key = json_sql.to_json_text("field.key")
    value = json_sql.to_json_text("field.value")
    other_fields = f"""transform(
        filter(map_entries({json_sql.parse_map("body")}), field -> {json_sql.scalar("field.key")} <> 'park_id'),
        field -> concat({key}, ':', coalesce({value}, 'null')))"""
    # Line breaks are safe to strip: in well-formed JSON they only occur between tokens.
    single_line = (
        rf"replace(replace({_prepend_json_field('stamp', 'body')}, '\n'), '\r')"
    )
    return rf"""IF(
        stamp IS NOT NULL AND (contains(body, '"park_id"') OR body RLIKE '\\\\u00[5-7]'),
        concat('{{', concat_ws(',', stamp, {other_fields}), '}}'),
        {single_line})"""


def to_files(responses: DataFrame) -> DataFrame:
    """Add the output file ``path`` and ``content`` for each response. Array elements are stored unchanged."""
    elements = f"transform({json_sql.parse_array('body')}, node -> coalesce({json_sql.to_json_text('node')}, 'null'))"
    content = expr(
        rf"concat(IF({IS_OBJECT}, {_object_line()}, array_join({elements}, '\n')), '\n')"
    )
    park_id_field = concat(
        lit('"park_id":'), when(col("source") == QUEUE_SOURCE, col("park_id"))
    )
    partition_values = (
        date_part(lit(column), to_local_time("folder_time"))
        for column in FOLDER_COLUMNS
    )
    path = format_string(_PATH_TEMPLATE, "source", *partition_values, "file_name")
    return responses.withColumn("stamp", park_id_field).withColumns(
        {"path": path, "content": content}
    )


def land(responses: DataFrame, lake: Lake) -> None:
    """Write all eligible responses to the lake. This operation is idempotent."""
    land_candidates(select_landing_candidates(responses), lake)


def land_candidates(
    candidates: DataFrame,
    lake: Lake,
    landing_log: DayTable | None = None,
    progress: JobProgress | None = None,
) -> None:
    """Write the latest of the ``candidates`` for each file key, unless it or a newer response is already landed.

    Files are written before their landing log entries. If the job stops in between, a rerun completes the landing.
    """
    landing_log = landing_log or get_landing_log(lake)
    version = struct("fetched_at", "response_id")
    keyed = candidates.withColumns(
        {
            "folder_time": period_start("fetched_at", MINUTE),
            "file_name": expr(_FILE_NAME),
        }
    )
    latest = greatest_per_key(
        keyed, FILE_KEY, ["fetched_at", "response_id", "park_id", "body"]
    )
    existing = get_latest_per_file(
        landing_log.read_near(keyed.select("folder_time"))
    ).select(*FILE_KEY, version.alias("holder"))
    upserts = null_safe_join(latest, existing, FILE_KEY, "left").filter(
        col("holder").isNull() | (version > col("holder"))
    )
    landing_log.append(
        lake.store(to_files(upserts), *LANDING_LOG_LAYOUT.columns), progress
    )


def _land_and_read(
    spark: SparkSession, data_dir: str, source: str, schema: RecordSchema
) -> DataFrame:
    lake = Lake(spark, new_workspace(spark, "lake"))
    land(
        read_dataset(spark, data_dir, "api_responses").filter(col("source") == source),
        lake,
    )
    records = lake.lines(source).withColumnRenamed("line", "record")
    return records.withColumn("fields", expr(json_sql.parse_object("record", schema)))


@job
def land_parks_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest park list per minute to a new lake, one group per line, and read it back."""
    return _land_and_read(spark, data_dir, PARKS_SOURCE, GROUP).selectExpr(
        *FOLDER_COLUMNS,
        f"{INTEGER.from_node('fields.id')} AS company_id",
        f"{json_sql.scalar('fields.name')} AS company_name",
        f"{json_sql.array_length('fields.parks')} AS park_count",
        "record",
    )


@job
def land_queue_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest snapshot per park and minute to a new lake, with ``park_id`` added, and read it back."""
    return _land_and_read(spark, data_dir, QUEUE_SOURCE, SNAPSHOT_SHAPE).selectExpr(
        *FOLDER_COLUMNS,
        "file_name",
        f"{INTEGER.from_node('fields.park_id')} AS park_id",
        f"{json_sql.array_length('fields.lands')} AS land_count",
        f"{json_sql.array_length('fields.rides')} AS root_ride_count",
        "record",
    )
