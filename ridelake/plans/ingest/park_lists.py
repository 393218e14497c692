"""Parse park list responses to determine which parks to fetch and to resolve park names to ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline

from ridelake.errors import DataQualityError
from ridelake.functions import json_sql
from ridelake.functions.records import INTEGER, QUOTED_TEXT, parse_records
from ridelake.functions.sql_text import bind
from ridelake.operators.keyed import greatest_per_key, null_safe_join
from ridelake.plans.ingest.responses import IS_SUCCESSFUL
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset, read_documents
from ridelake.sources.feed import GROUP, PARKS_SOURCE

UNNAMED_GROUP = "Unknown Group"


def _parks_of_group(group: str) -> str:
    """Build SQL that extracts a group's parks. A group without a ``parks`` key is treated as a standalone park."""
    is_standalone = f"fields.parks IS NULL AND NOT array_contains(json_object_keys({group}), 'parks')"
    per_element_parse = f"transform({json_sql.elements('fields.parks')}, park -> {json_sql.members('park', ['id'])})"
    strict_parse = json_sql.parse_strict(
        "fields.parks", "ARRAY<STRUCT<id: STRING>>", [0, "id"]
    )
    members = f"coalesce({strict_parse}, {per_element_parse}, array())"
    parks = f"""transform(
        IF(standalone, array(fields.id), {members}.id),
        id -> named_struct(
            'park_id', {INTEGER.from_node("id")},
            'group_name', coalesce({json_sql.scalar("fields.name")}, '{UNNAMED_GROUP}'),
            'standalone', standalone))"""
    return bind(
        "fields",
        json_sql.members(group, GROUP),
        bind("standalone", is_standalone, parks),
    )


def with_listed_parks(park_lists: DataFrame) -> DataFrame:
    """Replace ``body`` with ``listed``, an ordered array of parks with valid ids, or null if the list is invalid.

    A list is valid if it was fetched without error and is a non-empty JSON array.
    """
    parks = f"filter(flatten(transform(groups, one -> {_parks_of_group('one')})), p -> p.park_id IS NOT NULL)"
    listed = bind(
        "groups",
        json_sql.parse_array("body"),
        f"IF(array_size(groups) > 0, {parks}, NULL)",
    )
    return park_lists.withColumn(
        "listed", expr(f"IF({IS_SUCCESSFUL}, {listed}, NULL)")
    ).drop("body")


def filter_park_list_responses(responses: DataFrame) -> DataFrame:
    """Return only the responses to park list requests."""
    return responses.filter(col("source") == PARKS_SOURCE)


def get_latest_list_per_run(responses: DataFrame) -> DataFrame:
    """Return the ``listed`` parks from the latest park list response for each ``run_id``."""
    latest = greatest_per_key(
        filter_park_list_responses(responses),
        ["run_id"],
        ["response_id", "status", "error", "body"],
    )
    return with_listed_parks(latest).select("run_id", "listed")


def explode_listed_parks(park_lists: DataFrame) -> DataFrame:
    """Explode ``listed`` into one row per park, with a 1-based ``position`` and the park's columns."""
    indexed_parks = expr(
        "transform(listed, (park, index) -> struct(index + 1L AS position, park))"
    )
    other_columns = [column for column in park_lists.columns if column != "listed"]
    return park_lists.select(*other_columns, inline(indexed_parks)).select(
        *other_columns, "position", "park.*"
    )


def build_name_lookup(responses: DataFrame) -> DataFrame:
    """Map every ``park_name`` ever listed within a group to its most recent ``park_id``."""
    groups = parse_records("body", {"parks": {"id": INTEGER, "name": QUOTED_TEXT}})
    entries = (
        filter_park_list_responses(responses)
        .filter(IS_SUCCESSFUL)
        .selectExpr(
            "fetched_at", "response_id", f"posexplode({groups}) AS (group_no, company)"
        )
        .selectExpr("*", "posexplode(company.parks) AS (park_no, park)")
        .selectExpr("*", "park.name AS park_name", "park.id AS park_id")
        .filter("park_name IS NOT NULL AND park_id IS NOT NULL")
    )
    order_by = ["fetched_at", "response_id", "group_no", "park_no", "park_id"]
    return greatest_per_key(entries, ["park_name"], order_by).select(
        "park_name", "park_id"
    )


def resolve_names(
    requests: DataFrame, responses: DataFrame, strict: bool = False
) -> DataFrame:
    """Add ``park_id`` and ``found`` to requests by exact ``park_name`` match. Raise on unknown names if ``strict``."""
    resolved = null_safe_join(
        requests, build_name_lookup(responses), ["park_name"], "left"
    )
    if strict and (unmatched := resolved.filter("park_id IS NULL").first()):
        raise DataQualityError(f"no park is called {unmatched.park_name!r}")
    return resolved.withColumn("found", col("park_id").isNotNull())


@job
def park_ids_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parks to fetch for each run, in park list order."""
    return explode_listed_parks(
        get_latest_list_per_run(read_dataset(spark, data_dir, "api_responses"))
    )


@job
def park_name_lookup(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Resolve each requested park name, current or historical, to its park id."""
    requests = read_dataset(spark, data_dir, "park_requests").select(
        "request_id", "park_name"
    )
    return resolve_names(
        requests, read_documents(spark, data_dir, "api_responses"), strict
    )
