"""Replay a stored dataset to a streaming job in several batches (waves)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ridelake.functions.clock import get_time_range
from ridelake.session import use_microsecond_timestamps, enable_concurrent_writers
from ridelake.sources.datasets import (
    ARRIVAL_COLUMNS,
    JSON_DATASETS,
    read_dataset,
    read_documents,
)
from ridelake.sources.storage import HadoopFolder
from ridelake.sources.workspace import get_shared_folder

DEFAULT_WAVES = 3


def compute_wave_end_times(
    rows: DataFrame, arrival_column: str, waves: int = DEFAULT_WAVES
) -> list[datetime]:
    """Split the time range of ``arrival_column`` into ``waves`` equal intervals and return their end times."""
    period = get_time_range(rows, arrival_column)
    return (
        [
            period.start + (period.end - period.start) * wave // waves
            for wave in range(1, waves + 1)
        ]
        if period
        else []
    )


def wave_number(arrival_column: str, end_times: list[datetime]) -> Column:
    """Return the 0-based index of the wave that contains a row's arrival time."""
    return sum(
        ((col(arrival_column) > end_time).cast("int") for end_time in end_times), lit(0)
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    columns: Sequence[str] = ("*",),
    waves: int = DEFAULT_WAVES,
) -> Iterator[DataFrame]:
    """Yield file streams that together replay a dataset. Run the job on each in turn, with the same checkpoint.

    The ``columns`` are staged once, partitioned by arrival time, and moved to the input folder one wave at a time, so
    the job stops and resumes between waves. The staged copy is deleted after the last wave.
    """
    df = read_dataset(spark, data_dir, dataset)
    arrival_column = ARRIVAL_COLUMNS[dataset]
    source_df = (
        read_documents(spark, data_dir, dataset) if dataset in JSON_DATASETS else df
    )
    waves_df = source_df.select(
        *columns,
        wave_number(
            arrival_column, compute_wave_end_times(df, arrival_column, waves)
        ).alias("wave"),
    )
    reader = spark.readStream.schema(waves_df.drop("wave").schema).option(
        "recursiveFileLookup", True
    )

    enable_concurrent_writers(spark)
    shared_folder = HadoopFolder(spark, get_shared_folder(spark))
    with shared_folder.scratch("replays") as staging_dir:
        with use_microsecond_timestamps(spark):
            waves_df.write.partitionBy("wave").parquet(
                shared_folder.path(f"{staging_dir}/pending")
            )
        for index, wave_dir in enumerate(
            shared_folder.glob(f"{staging_dir}/pending/wave=*")
        ):
            shared_folder.move(wave_dir, f"{staging_dir}/inbox/{index}")
            yield reader.parquet(shared_folder.path(f"{staging_dir}/inbox"))
