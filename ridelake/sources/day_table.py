"""Parquet tables partitioned by UTC day, with atomic commits.

Overwriting Parquet folders in place exposes partial writes to readers and loses data if the job fails.
Instead, Spark writes each change to a new folder, and a small commit manifest then lists the partition folders
that make up the table::

    <table>/write=<id>/dt=2025-03-30/part=rows/*.parquet
    <table>/write=<id>/dt=2025-03-30/part=quarantine/*.parquet
    <table>/_commits/7.json

Each commit also records the load job's progress, keeping data, quarantine and progress consistent. Files are
never overwritten or deleted; ``DayTable.unused_folders`` lists the candidates for a retention policy to remove.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Container, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, regexp_extract, unix_micros, when
from pyspark.sql.types import DateType, StructType

from ridelake.errors import CommitConflict
from ridelake.functions.clock import DAY, TimeRange, to_utc, get_max_timestamp, utc_day
from ridelake.functions.sql_text import identifier
from ridelake.operators.keyed import null_safe_join, with_join_hint
from ridelake.session import use_microsecond_timestamps
from ridelake.sources.storage import HadoopFolder

ROWS = "rows"
QUARANTINE = "quarantine"

# Rows where this map is non-null are quarantined. It holds the raw text of each failed column, and null for the others.
RAW_VALUES = "raw_values"
# The path of the lake file that a row was loaded from, if any.
SOURCE_FILE = "source_file"
# Metadata columns stored alongside the table's own columns and preserved when rows are rewritten.
HIDDEN_FIELDS = f"{RAW_VALUES} MAP<STRING, STRING>, {SOURCE_FILE} STRING"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_DIR_PATTERN = r"(write=[^/]+/dt=[^/]+/part=[^/]+)/[^/]+$"
# High enough that days in one write rarely share a shuffle partition. AQE coalesces small ones and splits large ones.
_DAY_BUCKETS = 200

_RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, timestamp or date partition column, and sort order within files."""

    schema: str
    partition_by: str | None
    cluster_by: tuple[str, ...] = ()

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.fields.fieldNames()


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date = date.min
    last: date = date.max

    @classmethod
    def touched_by(cls, period: TimeRange) -> DayRange:
        return cls(period.start.date(), (period.end - timedelta.resolution).date())

    def __contains__(self, day: date | None) -> bool:
        return day is not None and self.first <= day <= self.last


class PartitionFolder(NamedTuple):
    """The folder holding either the valid or the quarantined rows of one write for one day."""

    name: str
    part: str
    day: date | None

    @classmethod
    def called(cls, name: str) -> PartitionFolder:
        _, day, part = (segment.partition("=")[2] for segment in name.split("/"))
        return cls(
            name, part, None if day == _NULL_PARTITION else date.fromisoformat(day)
        )


class JobProgress(NamedTuple):
    """The position that ``job`` has processed up to: a batch ID or a timestamp in microseconds."""

    job: str
    position: int


class WriteResult(NamedTuple):
    """The folders and row counts produced by one write."""

    folders: list[PartitionFolder]
    rows: int = 0
    quarantined: int = 0

    @property
    def days(self) -> set[date | None]:
        """The partition dates that received valid rows."""
        return {folder.day for folder in self.folders if folder.part == ROWS}


class StagedDelete(NamedTuple):
    """An uncommitted copy-on-write delete of ``rows``. A commit swaps the ``replaced`` folders for ``remainder``."""

    replaced: list[PartitionFolder]
    remainder: list[PartitionFolder]
    rows: Callable[[], DataFrame]


class _Commit(NamedTuple):
    number: int
    folders: list[PartitionFolder]
    progress: dict[str, int]


class DayTable:
    """A day-partitioned table at ``path``, empty until its first commit. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        self.spark = spark
        self.layout = layout
        self._home = HadoopFolder(spark, path)
        self.path = self._home.root

    def folders(
        self, days: Container[date | None] | None = None, part: str | None = None
    ) -> list[PartitionFolder]:
        """Return the folders in the latest commit, optionally filtered by ``days`` and ``part``."""
        return [
            folder
            for folder in self._head().folders
            if (days is None or folder.day in days) and part in (None, folder.part)
        ]

    def scan(
        self, folders: Iterable[PartitionFolder], extra_fields: str | None = None
    ) -> DataFrame:
        """Read ``folders`` with the table's schema, plus any ``extra_fields`` stored alongside it."""
        schema = ", ".join(filter(None, (self.layout.schema, extra_fields)))
        paths = [self._home.path(folder.name) for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else self.spark.sql(_empty_table_sql(schema))
        )

    def read(self, days: Container[date | None] | None = None) -> DataFrame:
        """Read the table's valid rows. If ``days`` is given, other partitions are neither read nor listed."""
        return self.scan(self.folders(days, ROWS))

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows from ``start`` (inclusive) to ``end`` (exclusive)."""
        period = TimeRange(to_utc(start), to_utc(end))
        return self.read(DayRange.touched_by(period)).filter(
            period.holds(self.layout.partition_by)
        )

    def quarantine(self) -> DataFrame:
        """Read the quarantined rows, including the raw values that failed conversion."""
        return self.scan(self.folders(part=QUARANTINE), HIDDEN_FIELDS)

    def read_near(self, timestamps_df: DataFrame, after: int = 0) -> DataFrame:
        """Read a superset of the rows at the given timestamps or up to ``after`` microseconds later.

        ``timestamps_df`` must have a single column. For each day, only the range spanned by its timestamps is read.
        """
        folders, range_predicate, _ = self._near(timestamps_df, ROWS, after)
        return self.scan(folders).filter(range_predicate)

    def previous_folders(self) -> list[PartitionFolder]:
        """Return the folders in the previous version of the table."""
        return self._commit_numbered(max(self._head().number - 1, 0)).folders

    def watermark(self) -> datetime | None:
        """Return the table's maximum timestamp, scanning only the latest day partition."""
        days = [folder.day for folder in self.folders(part=ROWS) if folder.day]
        return (
            get_max_timestamp(self.read({max(days)}), self.layout.partition_by)
            if days
            else None
        )

    def position(self, job_name: str) -> int | None:
        """Return the last position committed by ``job_name``, if any."""
        return self._head().progress.get(job_name)

    def has_reached(self, progress: JobProgress) -> bool:
        """Return whether the job has already committed data up to ``progress``."""
        position = self.position(progress.job)
        return position is not None and position >= progress.position

    def unused_folders(self) -> list[str]:
        """Return the paths of replaced or uncommitted folders, including those of in-progress writes."""
        referenced = {folder.name for folder in self.folders()}
        return [
            self._home.path(name)
            for name in self._home.glob("write=*/dt=*/part=*")
            if name not in referenced
        ]

    def write(
        self, df: DataFrame, extra_columns: Sequence[str] = (), rebalance: bool = True
    ) -> WriteResult:
        """Stage the table's columns of ``df`` in a new folder, invisible to readers until ``commit``.

        Rebalancing writes one file per small day partition and splits large ones across as many tasks as needed.
        Without ``rebalance`` there is no shuffle, and each task writes one file per day in its input.
        Rows are counted in the final stage, where task retries are not double-counted.
        """
        write_dir = f"write=w{uuid4().hex}"
        hidden_columns = [
            column for column in (RAW_VALUES, SOURCE_FILE) if column in df.columns
        ]
        is_invalid = (
            col(RAW_VALUES).isNotNull() if RAW_VALUES in hidden_columns else lit(False)
        )
        rebalance_args = (_DAY_BUCKETS, "dt") if self.layout.partition_by else ()
        observation = Observation()
        dated_df = df.select(
            *self.layout.columns,
            *extra_columns,
            *hidden_columns,
            self._day().alias("dt"),
        )
        output_df = (
            (dated_df.hint("rebalance", *rebalance_args) if rebalance else dated_df)
            .observe(
                observation,
                count_if(~is_invalid).alias("rows"),
                count_if(is_invalid).alias("quarantined"),
            )
            .withColumn("part", when(is_invalid, QUARANTINE).otherwise(ROWS))
        )
        if self.layout.cluster_by:
            output_df = output_df.sortWithinPartitions(
                "dt", "part", *self.layout.cluster_by
            )
        with use_microsecond_timestamps(output_df.sparkSession):
            output_df.write.partitionBy("dt", "part").parquet(
                self._home.path(write_dir)
            )
        folders = [
            PartitionFolder.called(name)
            for name in self._home.glob(f"{write_dir}/dt=*/part=*")
        ]
        return WriteResult(folders, **observation.get) if folders else WriteResult([])

    def without_anything(self) -> StagedDelete:
        """Stage a delete of all valid and quarantined rows."""
        folders = self.folders()
        return StagedDelete(folders, [], lambda: self.scan(folders, HIDDEN_FIELDS))

    def without_period(self, period: TimeRange) -> StagedDelete:
        """Stage a delete of the valid and quarantined rows within ``period``."""
        in_period = period.holds(self.layout.partition_by)
        folders = self.folders(DayRange.touched_by(period))
        return self.without(
            folders, lambda df: df.filter(in_period), lambda df: df.filter(~in_period)
        )

    def without_keys(self, keys_df: DataFrame) -> StagedDelete:
        """Stage a delete of the valid and quarantined rows matching ``keys_df``, which must include the time column."""
        folders, range_predicate, key_count = self._near(
            keys_df.select(self.layout.partition_by)
        )
        keys_df = with_join_hint(keys_df, key_count)
        return self.without(
            folders,
            lambda df: null_safe_join(
                df.filter(range_predicate), keys_df, keys_df.columns, "left_semi"
            ),
            lambda df: null_safe_join(df, keys_df, keys_df.columns, "left_anti"),
        )

    def without(
        self,
        folders: Sequence[PartitionFolder],
        to_delete: _RowFilter,
        to_keep: _RowFilter,
    ) -> StagedDelete:
        """Stage a delete of the rows in ``folders`` selected by ``to_delete``; ``to_keep`` selects the remaining rows.

        Each load has its own folders, so correcting a few loads rewrites only their data rather than the whole day.
        """
        replaced = []
        if folders:
            folder_name = regexp_extract(
                "_metadata.file_path", _PARTITION_DIR_PATTERN, 1
            )
            matched_df = to_delete(
                self.scan(folders, HIDDEN_FIELDS).withColumn("folder", folder_name)
            )
            replaced = [
                PartitionFolder.called(row.folder)
                for row in matched_df.select("folder").distinct().collect()
            ]
        df = self.scan(replaced, HIDDEN_FIELDS)
        return StagedDelete(
            replaced,
            self.write(to_keep(df)).folders if replaced else [],
            lambda: to_delete(df),
        )

    def _near(
        self, df: DataFrame, part: str | None = None, after: int = 0
    ) -> tuple[list[PartitionFolder], str, int]:
        """Return the folders and SQL predicate covering each day's timestamp range in ``df``, and its row count."""
        folders = self.folders(part=part)
        column = identifier(self.layout.partition_by)
        if not folders:
            return [], "false", 0
        days, predicates, row_count = set(), [], 0
        bounds = (unix_micros(agg_fn("time")) for agg_fn in (F.min, F.max))
        for day, start, end, count in (
            df.toDF("time")
            .groupBy(utc_day("time"))
            .agg(*bounds, F.count("*"))
            .collect()
        ):
            row_count += count
            if day is None:
                days.add(None)
                predicates.append(f"{column} IS NULL")
            else:
                days.update(
                    day + timedelta(offset)
                    for offset in range((end + after) // DAY - start // DAY + 1)
                )
                predicates.append(
                    f"{column} >= timestamp_micros({start}) AND {column} <= timestamp_micros({end + after})"
                )
        return (
            [folder for folder in folders if folder.day in days],
            " OR ".join(predicates) or "false",
            row_count,
        )

    def commit(
        self,
        added: Sequence[PartitionFolder],
        replaced: Sequence[PartitionFolder] = (),
        progress: JobProgress | None = None,
    ) -> None:
        """Atomically swap the ``replaced`` folders for the ``added`` folders and record ``progress``."""
        head = self._head()
        if not set(replaced) <= set(head.folders):
            raise CommitConflict(f"{self.path} has changed since this job read it")
        manifest = {
            "folders": sorted(
                folder.name for folder in {*head.folders, *added} - set(replaced)
            ),
            "progress": head.progress | dict([progress] if progress else []),
        }
        try:
            self._home.create_text(
                _commit_file_path(head.number + 1), json.dumps(manifest, indent=1)
            )
        except FileExistsError as exc:
            raise CommitConflict(
                f"another job has just committed to {self.path}"
            ) from exc

    def append(self, df: DataFrame, progress: JobProgress | None = None) -> WriteResult:
        """Append ``df`` without reading or rewriting existing data. Raise if ``progress`` is already committed."""
        write_result = self.write(df)
        self._refuse_repeat(progress)
        self.commit(write_result.folders, progress=progress)
        return write_result

    def replace(
        self,
        df: DataFrame,
        days: Container[date | None] | None = None,
        progress: JobProgress | None = None,
    ) -> WriteResult:
        """Overwrite the whole table, or only the partitions in ``days``, with ``df``. Quarantine is replaced too."""
        replaced = self.folders(days)
        write_result = self.write(df)
        self.commit(write_result.folders, replaced, progress)
        return write_result

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: JobProgress | None = None,
    ) -> None:
        """Merge ``df`` into the table, rewriting overlapping day partitions as ``merge_fn(existing_df, new_df)``.

        ``df`` is evaluated once, and partitions without new rows are not read.
        """
        write_result = self.write(df)
        added, existing = write_result.folders, self.folders(write_result.days, ROWS)
        if existing:
            existing_days = {folder.day for folder in existing}
            overlapping = {
                folder
                for folder in added
                if folder.part == ROWS and folder.day in existing_days
            }
            merge_result = self.write(
                merge_fn(self.scan(existing), self.scan(overlapping))
            )
            added = [
                folder for folder in added if folder not in overlapping
            ] + merge_result.folders
        self._refuse_repeat(progress)
        self.commit(added, existing, progress)

    def _refuse_repeat(self, progress: JobProgress | None) -> None:
        if progress and self.has_reached(progress):
            raise CommitConflict(f"{self.path} already holds the rows up to {progress}")

    def _day(self) -> Column:
        column = self.layout.partition_by
        if column is None:
            return lit(None).cast("date")
        return (
            col(column)
            if self.layout.fields[column].dataType == DateType()
            else utc_day(column)
        )

    def _head(self) -> _Commit:
        """Return the latest commit. Versions are contiguous, so exponential search finds it without listing files."""

        def is_missing(version: int) -> bool:
            return not self._home.exists(_commit_file_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self._commit_numbered(
            bisect_left(range(1, upper_bound), True, key=is_missing)
        )

    def _commit_numbered(self, version: int) -> _Commit:
        if version == 0:
            return _Commit(0, [], {})
        manifest = json.loads(self._home.read_text(_commit_file_path(version)))
        return _Commit(
            version,
            [PartitionFolder.called(name) for name in manifest["folders"]],
            manifest["progress"],
        )


def _commit_file_path(version: int) -> str:
    return f"_commits/{version}.json"


def _empty_table_sql(schema: str) -> str:
    return f"SELECT nothing.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS nothing) WHERE false"
