"""Park dimension: current state, change history and point-in-time lookups."""

from __future__ import annotations

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from ridelake.functions.clock import add_micros
from ridelake.functions.sql_text import literal
from ridelake.functions.waits import filter_not_null, is_valid_wait
from ridelake.operators.id_sets import build_id_bitmaps, bitmap_cardinality
from ridelake.operators.keyed import greatest_per_key, null_safe_join
from ridelake.operators.timeline import (
    join_as_of,
    with_previous_time,
    with_running_aggregates,
)
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset
from ridelake.sources.workspace import checkpoint

ATTRIBUTES = (
    "company_id",
    "company_name",
    "park_name",
    "continent",
    "country",
    "latitude",
    "longitude",
    "timezone",
)


def get_latest_values(parks_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest row for each ``park_id``, breaking ties by the greatest values."""
    return greatest_per_key(
        filter_not_null(parks_df, "park_id"), ["park_id"], ["loaded_at", *columns]
    ).drop("loaded_at")


@cache
def _is_iana_zone() -> str:
    """Build a SQL predicate checking that ``zone`` is an IANA name that Spark supports.

    Both checks are needed: Spark also accepts offsets and abbreviations, and may not support the newest IANA names.
    """
    zone_literals = ", ".join(map(literal, sorted(available_timezones())))
    return f"IF(zone IN ({zone_literals}), try_make_timestamp_ltz(2000, 1, 1, 0, 0, 0, zone) IS NOT NULL, false)"


def get_park_timezones(parks_df: DataFrame) -> DataFrame:
    """Return each park's latest non-null time zone as ``zone``, dropping parks where it is not an exact IANA name."""
    zones_df = get_latest_values(filter_not_null(parks_df, "timezone"), "timezone")
    return zones_df.withColumnRenamed("timezone", "zone").filter(_is_iana_zone())


def get_current_parks(parks_df: DataFrame) -> DataFrame:
    """Return each park's latest attributes, first and last load times, and whether it is in the latest load."""
    deduplicated_df = greatest_per_key(
        filter_not_null(parks_df, "park_id"), ["park_id", "loaded_at"], ATTRIBUTES
    )
    latest_df = greatest_per_key(
        deduplicated_df,
        ["park_id"],
        ["loaded_at", *ATTRIBUTES],
        F.min("loaded_at").alias("first_seen"),
        F.max("loaded_at").alias("last_seen"),
        count("*").alias("load_count"),
    )
    latest_load_time = parks_df.agg(F.max("loaded_at")).scalar()
    return latest_df.drop("loaded_at").withColumn(
        "is_listed", col("last_seen") == latest_load_time
    )


def build_attribute_history(parks_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of park attributes, with a version number and validity period per row."""
    deduplicated_df = greatest_per_key(
        filter_not_null(parks_df, "park_id"), ["park_id", "loaded_at"], ATTRIBUTES
    )
    states_df = checkpoint(
        deduplicated_df.select(
            "park_id", "loaded_at", struct(*ATTRIBUTES).alias("state")
        )
    )
    # Add a null-state sentinel row after each park's last load so the final version needs no special handling.
    sentinels_df = states_df.groupBy("park_id").agg(
        add_micros(F.max("loaded_at"), 1).alias("loaded_at")
    )

    def with_previous_row_and_count(
        df: DataFrame, count_column: str, *columns: str
    ) -> DataFrame:
        aggregations = {
            "previous": (F.max, struct("loaded_at", *columns)),
            count_column: (F.sum, expr("1L")),
        }
        return with_running_aggregates(
            df, ["park_id"], "loaded_at", aggregations, exclusive=True
        )

    changes_df = checkpoint(
        with_previous_row_and_count(
            states_df.unionByName(sentinels_df, allowMissingColumns=True),
            "loads_before",
            "state",
        )
        .filter("state IS DISTINCT FROM previous.state")
        .drop("previous")
    )
    return (
        with_previous_row_and_count(changes_df, "version", "loads_before", "state")
        .filter("previous IS NOT NULL")
        .selectExpr(
            "park_id",
            "version",
            "previous.state.*",
            "previous.loaded_at AS valid_from",
            "IF(state IS NULL, NULL, loaded_at) AS valid_to",
            "loads_before - zeroifnull(previous.loads_before) AS load_count",
        )
    )


def detect_park_list_changes(parks_df: DataFrame) -> DataFrame:
    """Detect parks added or removed between consecutive loads.

    A park scores +1 for each load it appears in and -1 for the following load; a sum of zero means no change.
    """
    loads_df = with_previous_time(
        parks_df.select("loaded_at").distinct(), [], "loaded_at", "previous_loaded_at"
    )
    comparisons_df = loads_df.filter("previous_loaded_at IS NOT NULL").selectExpr(
        "*", "stack(2, loaded_at, 1, previous_loaded_at, -1) AS (listed_at, vote)"
    )
    listed_parks_df = (
        filter_not_null(parks_df, "park_id")
        .select(col("loaded_at").alias("listed_at"), "park_id")
        .distinct()
    )
    return (
        null_safe_join(listed_parks_df, comparisons_df, ["listed_at"])
        .groupBy("loaded_at", "park_id", "previous_loaded_at")
        .agg(
            expr(
                "CASE sum(vote) WHEN 1 THEN 'added' WHEN -1 THEN 'removed' END AS change"
            )
        )
        .filter("change IS NOT NULL")
    )


def join_park_attributes(readings_df: DataFrame, parks_df: DataFrame) -> DataFrame:
    """Join each reading to its park's attributes as of the reading's timestamp."""
    attributes_df = parks_df.select(
        "park_id", "loaded_at", "company_id", "park_name", "country", "timezone"
    )
    return join_as_of(readings_df, attributes_df, ["park_id"], "timestamp", "loaded_at")


def get_waits_for_requests(
    requests_df: DataFrame, parks_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Return the open ride count and maximum wait from the named park's latest snapshot as of each request."""
    name_lookup_df = greatest_per_key(
        filter_not_null(parks_df, "park_name", "park_id"),
        ["park_name"],
        ["loaded_at", "park_id"],
    )
    resolved_df = checkpoint(
        null_safe_join(
            requests_df, name_lookup_df.drop("loaded_at"), ["park_name"], "left"
        ).drop("park_name")
    )
    max_wait = F.max(when(is_valid_wait(), col("wait_time"))).alias("longest")
    snapshots_df = (
        build_id_bitmaps(
            readings_df,
            ["park_id", "timestamp"],
            "ride_id",
            {"open": col("is_open")},
            max_wait,
        )
        .groupBy("park_id", col("timestamp").alias("snapshot_time"))
        .agg(
            bitmap_cardinality("open").alias("open_rides"),
            F.max("longest").alias("max_wait"),
        )
    )
    joined_df = join_as_of(
        resolved_df, snapshots_df, ["park_id"], "requested_at", "snapshot_time"
    )
    return joined_df.select(
        "request_id", "park_id", "snapshot_time", "open_rides", "max_wait"
    ).fillna({"open_rides": 0})


@job
def current_park_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every park ever listed, with its latest attributes."""
    return get_current_parks(read_dataset(spark, data_dir, "park_history"))


@job
def park_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the slowly changing park dimension, where changes such as a new name or owner start a new version."""
    return build_attribute_history(read_dataset(spark, data_dir, "park_history"))


@job
def park_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when parks were added to or removed from the park list."""
    return detect_park_list_changes(read_dataset(spark, data_dir, "park_history"))


@job
def readings_with_park_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its park's owner, name, country and time zone as of the reading's timestamp."""
    readings_df = read_dataset(spark, data_dir, "ride_history")
    return join_park_attributes(
        readings_df.select("timestamp", "park_id", "ride_id", "is_open", "wait_time"),
        read_dataset(spark, data_dir, "park_history"),
    )


@job
def waits_by_park_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up wait times by park name as of each request's timestamp."""
    return get_waits_for_requests(
        *(
            read_dataset(spark, data_dir, name)
            for name in ("park_requests", "park_history", "ride_history")
        )
    )
