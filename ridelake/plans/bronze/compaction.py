"""Compact the small files of completed days into a few large pack files."""

from __future__ import annotations

import gzip
import json
import logging
import math
import re
from datetime import UTC, date, datetime, timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    format_string,
    from_json,
    lit,
    pmod,
    substring_index,
    when,
    xxhash64,
)

from ridelake.functions.clock import TimeRange, utc_day
from ridelake.plans.bronze.snapshots import with_valid_partition_time
from ridelake.plans.bronze.uploads import get_live_files
from ridelake.registry import job
from ridelake.session import pickle_module_by_value
from ridelake.sources.datasets import read_dataset
from ridelake.sources.feed import SOURCES
from ridelake.sources.lake import IS_NOT_BLANK, PACKED_FOLDER, Lake
from ridelake.sources.objects import ObjectStore
from ridelake.sources.workspace import checkpoint, new_workspace

pickle_module_by_value(__name__)

log = logging.getLogger(__name__)


def get_active_day(lake: Lake) -> date:
    """Return the day still being written: the latest day partition in any source, or today if the lake is empty."""
    days = (
        day for source in SOURCES for day in lake.day_folders(source).values() if day
    )
    return max(days, default=datetime.now(UTC).date())


def compact_lake(lake: Lake, before: date, pack_bytes: int = 1 << 26) -> list[str]:
    """Compact files with a valid partition time on days earlier than ``before``, and return those days' folders.

    Each file keeps its path and content, so the bronze tables read the same before, during and after compaction.
    A day's first compaction creates one pack per ``pack_bytes`` of text, and later uploads are merged into those packs.
    A source file is removed only if it matches its packed copy, so concurrent uploads are left for the next run.
    """
    completed_days = TimeRange.of_days(date.min, before - timedelta(days=1))
    uncompacted_df = reduce(
        DataFrame.unionByName,
        (lake.listing(source, completed_days) for source in SOURCES),
    )
    uncompacted_df = checkpoint(
        uncompacted_df.select(
            "path",
            "size",
            "modified",
            substring_index("path", "/hour=", 1).alias("day"),
        )
    )
    bytes_by_day = dict(uncompacted_df.groupBy("day").sum("size").collect())
    pack_counts = {
        day: _get_pack_count(lake, day) or math.ceil((size + 1) / pack_bytes)
        for day, size in bytes_by_day.items()
    }
    if pack_counts:
        pack_count = from_json(lit(json.dumps(pack_counts)), "MAP<STRING, INT>")[
            col("day")
        ]
        pack_path = format_string(
            f"{PACKED_FOLDER}/%s/%05d-of-%05d.json.gz",
            "day",
            pmod(xxhash64("path"), pack_count),
            pack_count,
        )
        # The rows are small but trigger heavy I/O, so Spark must not coalesce their partitions.
        files_by_pack = (
            uncompacted_df.withColumn("pack", pack_path)
            .repartition(sum(pack_counts.values()), "pack")
            .groupBy("pack")
        )
        store = lake.objects
        files_by_pack.applyInArrow(
            lambda files: compact_into_pack(store, files), "pack STRING"
        ).count()
    log.info("compacted %d day folders", len(pack_counts))
    return sorted(pack_counts)


def compact_into_pack(store: ObjectStore, files: pa.Table) -> pa.Table:
    """Upsert ``files`` into their ``pack`` and remove the originals.

    Source files are read before the pack, so any file already removed by another task attempt is found in the pack.
    """
    pack_path = files["pack"][0].as_py()
    file_metadata = files.select(["path", "size", "modified"]).to_pylist()
    contents = store.each(store.read, files["path"].to_pylist())
    existing_files = [
        (file, content)
        for file, content in zip(file_metadata, contents, strict=True)
        if content is not None
    ]

    lines_by_path = {
        json.loads(line)["path"]: line
        for line in gzip.decompress(store.read(pack_path) or b"").splitlines()
    }
    for file, content in existing_files:
        lines_by_path[file["path"]] = json.dumps(
            file | {"content": content.decode(errors="replace")}
        ).encode()
    store.replace(
        pack_path,
        gzip.compress(
            b"\n".join(lines_by_path[path] for path in sorted(lines_by_path)),
            compresslevel=4,
            mtime=0,
        ),
    )
    store.each(lambda entry: store.retire(entry[0]["path"], entry[1]), existing_files)
    return pa.table({"pack": [pack_path]})


def _get_pack_count(lake: Lake, day_folder: str) -> int | None:
    pack_paths = lake.home.glob(f"{PACKED_FOLDER}/{day_folder}/*.json.gz")
    return (
        int(re.search(r"-of-(\d+)\.json\.gz\Z", pack_paths[0])[1])
        if pack_paths
        else None
    )


def build_inventory(lake: Lake) -> DataFrame:
    """Count source files, lines, minutes and physical files per source and day, skipping invalid partition times."""

    def read_files_with_location(source: str) -> DataFrame:
        return lake.files_with_packs(source).withColumn(
            "holder", coalesce("pack", "path")
        )

    line_count = expr(rf"size(filter(split(content, '\n'), line -> {IS_NOT_BLANK}))")
    files_df = with_valid_partition_time(
        reduce(DataFrame.unionByName, map(read_files_with_location, SOURCES))
    ).withColumn("lines", line_count)
    return files_df.groupBy("source", utc_day("timestamp").alias("day")).agg(
        count("*").alias("source_files"),
        F.sum("lines").alias("line_count"),
        count_distinct(when(col("lines") > 0, col("timestamp"))).alias("minute_count"),
        count_distinct("holder").alias("files_after"),
    )


@job
def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the uploads in a new lake, compact all days but the last, and return the resulting inventory."""
    lake = Lake(spark, new_workspace(spark, "lake"))
    lake.store(
        with_valid_partition_time(
            get_live_files(read_dataset(spark, data_dir, "lake_files"))
        )
    )
    active_day = get_active_day(lake)
    compact_lake(lake, before=active_day)
    inventory_df = build_inventory(lake)
    return inventory_df.select(
        "source",
        "day",
        (col("day") < active_day).alias("compacted"),
        *inventory_df.columns[2:],
    )
