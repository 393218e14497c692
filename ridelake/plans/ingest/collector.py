"""Poll the feed once: fetch the park list, then a snapshot of every listed park."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ridelake.plans.ingest.park_lists import (
    explode_listed_parks,
    get_latest_list_per_run,
)
from ridelake.sources.client import FeedClient
from ridelake.sources.datasets import SCHEMAS
from ridelake.sources.feed import PARKS_SOURCE, QUEUE_SOURCE

# response_id is run_id * _IDS_PER_RUN plus the park's position in the list.
_IDS_PER_RUN = 10**9


def poll(
    spark: SparkSession, client: FeedClient, log_dir: str, run_id: int | None = None
) -> DataFrame:
    """Poll the feed, write the responses under ``log_dir`` and return them. ``run_id`` defaults to the Unix time.

    Responses are written before any downstream read, so losing an executor repeats only its unfinished requests.
    Parks listed more than once are fetched once, and an invalid park list ends the run.
    """
    run_id = int(time.time()) if run_id is None else run_id

    def fetch_and_store(requests: DataFrame, source: str) -> DataFrame:
        response_id = col("run_id") * _IDS_PER_RUN + col("position")
        output_dir = f"{log_dir}/{run_id}/{source}"
        client.fetch(
            requests.withColumns({"response_id": response_id, "source": lit(source)})
        ).write.parquet(output_dir)
        return spark.read.schema(SCHEMAS["api_responses"]).parquet(output_dir)

    list_request = spark.range(run_id, run_id + 1).selectExpr(
        "id AS run_id", "bigint(NULL) AS park_id", "0 AS position"
    )
    list_responses = fetch_and_store(list_request, PARKS_SOURCE)
    park_requests = (
        explode_listed_parks(get_latest_list_per_run(list_responses))
        .groupBy("run_id", "park_id")
        .agg(F.min("position").alias("position"))
    )
    return list_responses.unionByName(fetch_and_store(park_requests, QUEUE_SOURCE))
