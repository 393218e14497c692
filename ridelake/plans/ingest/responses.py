"""Classify API responses by outcome: landed, empty, skipped or failed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, when

from ridelake.functions import json_sql
from ridelake.functions.clock import HOUR, period_start
from ridelake.functions.sql_text import literal
from ridelake.operators.keyed import null_safe_join
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset
from ridelake.sources.feed import QUEUE_SOURCE
from ridelake.sources.workspace import checkpoint

OUTCOMES = ("landed", "empty", "skipped", "failed")

# SQL predicates on a response. Checks on the body's JSON type assume that it is well-formed.
IS_SUCCESSFUL = "(error IS NULL AND status BETWEEN 200 AND 299)"
IS_OBJECT = "body RLIKE " + literal(r"^\s*\{")
IS_ARRAY = "body RLIKE " + literal(r"^\s*\[")
HAS_RECORDS = "body RLIKE " + literal(r"^\s*(?:\{|\[\s*+[^\]])")
IS_WELL_FORMED = json_sql.is_valid_json("body")
IS_SNAPSHOT_CANDIDATE = f"(source = '{QUEUE_SOURCE}' AND park_id IS NOT NULL AND {IS_SUCCESSFUL} AND {HAS_RECORDS})"
IS_VALID_SNAPSHOT = f"({IS_SNAPSHOT_CANDIDATE} AND {IS_WELL_FORMED})"

_IS_EMPTY_PAYLOAD = "body RLIKE " + literal(
    r'^\s*(?:\[\s*\]|null|false|""|-?0(?:\.0+)?(?:[eE][+-]?\d+)?)\s*\z'
)


def classify(responses: DataFrame) -> DataFrame:
    """Return one row per response, adding ``outcome`` and ``record_count`` and dropping ``body``.

    A 404 for a park is skipped. An empty array or falsy JSON scalar is empty, and any other scalar is a failure.
    Responses are classified before deduplication so that their bodies are never shuffled.
    """
    outcome = f"""CASE
        WHEN source = '{QUEUE_SOURCE}' AND status = 404 THEN 'skipped'
        WHEN ({IS_SUCCESSFUL} AND {IS_WELL_FORMED}) IS NOT TRUE THEN 'failed'
        WHEN {HAS_RECORDS} THEN 'landed'
        WHEN {_IS_EMPTY_PAYLOAD} THEN 'empty'
        ELSE 'failed' END"""
    record_count = f"CASE WHEN outcome <> 'landed' THEN 0L WHEN {IS_OBJECT} THEN 1L ELSE json_array_length(body) END"
    classified = responses.withColumn("outcome", expr(outcome)).withColumn(
        "record_count", expr(record_count)
    )
    return classified.drop("body").distinct()


def compute_hourly_health(responses: DataFrame) -> DataFrame:
    """Count outcomes, retried requests and failing parks per source and UTC hour."""
    outcome = col("outcome")
    return (
        classify(responses)
        .groupBy("source", period_start("fetched_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("responses"),
            *(count_if(outcome == name).alias(name) for name in OUTCOMES),
            count_if(col("attempts") > 1).alias("retried"),
            count_distinct(when(outcome == "failed", col("park_id"))).alias(
                "failed_parks"
            ),
        )
        .withColumn("landed_share", col("landed") / col("responses"))
    )


def find_failure_streaks(responses: DataFrame) -> DataFrame:
    """Find parks whose latest fetches returned no records, with each streak's length, start and outcome counts."""
    queue_responses = responses.filter(
        (col("source") == QUEUE_SOURCE) & col("park_id").isNotNull()
    )
    fetches = checkpoint(
        classify(queue_responses).select("park_id", "fetched_at", "outcome")
    )
    successes = (
        fetches.filter("outcome = 'landed'")
        .groupBy("park_id")
        .agg(F.max("fetched_at").alias("last_landed"))
    )
    return (
        null_safe_join(
            fetches.filter("outcome <> 'landed'"), successes, ["park_id"], "left"
        )
        .filter("last_landed IS NULL OR fetched_at > last_landed")
        .groupBy("park_id", "last_landed")
        .agg(
            F.min("fetched_at").alias("failing_since"),
            count("*").alias("fetches"),
            *(
                count_if(col("outcome") == name).alias(name)
                for name in OUTCOMES
                if name != "landed"
            ),
        )
    )


@job
def response_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and record count of each response."""
    classified = classify(read_dataset(spark, data_dir, "api_responses"))
    return classified.select(
        "response_id", "source", "park_id", "outcome", "record_count"
    )


@job
def fetch_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly fetch health metrics to help detect outages and throttling."""
    return compute_hourly_health(read_dataset(spark, data_dir, "api_responses"))


@job
def failing_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List parks that have stopped returning data, to distinguish persistent outages from transient failures."""
    return find_failure_streaks(read_dataset(spark, data_dir, "api_responses"))
