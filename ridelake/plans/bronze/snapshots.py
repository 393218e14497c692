"""Bronze rows as snapshots, each representing the state of one park in one minute."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ridelake.functions import convert
from ridelake.functions.clock import to_utc, utc_day
from ridelake.operators.keyed import greatest_per_key, null_safe_join
from ridelake.registry import job
from ridelake.sources.datasets import read_dataset

SNAPSHOT_KEY = ("timestamp", "park_id")


def folder_time() -> Column:
    """Return the UTC minute encoded in a row's partition values, or null if they are invalid."""
    return expr(convert.folder_time())


def partition_date() -> Column:
    """Return the date of a row's day partition. Filtering on it enables partition pruning."""
    return utc_day(expr(convert.folder_time(hour="'0'", minute="'0'")))


def filter_partitions_after(bronze_df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Keep rows with a partition time after ``cutoff``, or all rows if it is None. Earlier days are pruned."""
    if cutoff is None:
        return bronze_df
    return bronze_df.filter(
        (partition_date() >= to_utc(cutoff).date()) & (folder_time() > to_utc(cutoff))
    )


def with_valid_partition_time(df: DataFrame) -> DataFrame:
    """Add the partition time as ``timestamp`` and drop rows where it is invalid."""
    return df.withColumn("timestamp", folder_time()).filter("timestamp IS NOT NULL")


def get_latest_uploads(bronze_df: DataFrame) -> DataFrame:
    """Return the rows of each snapshot's latest upload, with the number of superseded rows as ``replaced_rows``.

    Rows with a null park id are not deduplicated. The lookup stays small because it only contains snapshots uploaded
    more than once, and building it reads no JSON.
    """
    snapshots_df = with_valid_partition_time(bronze_df)
    upload_counts_df = (
        snapshots_df.filter("park_id IS NOT NULL")
        .groupBy(*SNAPSHOT_KEY, "uploaded_at")
        .count()
    )
    reuploaded_df = (
        greatest_per_key(
            upload_counts_df,
            SNAPSHOT_KEY,
            ["uploaded_at", "count"],
            F.sum("count").alias("total"),
        )
        .selectExpr(
            *SNAPSHOT_KEY,
            "uploaded_at AS last_upload",
            "total - count AS replaced_rows",
        )
        .filter("replaced_rows > 0")
    )
    return (
        null_safe_join(snapshots_df, reuploaded_df, SNAPSHOT_KEY, "left")
        .filter("last_upload IS NULL OR uploaded_at = last_upload")
        .drop("last_upload")
        .fillna({"replaced_rows": 0})
    )


@job
def latest_snapshot_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate snapshots, keeping the latest upload for each park and minute."""
    latest_df = get_latest_uploads(read_dataset(spark, data_dir, "bronze_queue"))
    return latest_df.select(
        *SNAPSHOT_KEY, "lands", "rides", "uploaded_at", "replaced_rows"
    )
