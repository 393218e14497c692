"""The bronze layer of the data lake: JSON Lines files partitioned by source and UTC minute.

``layer=bronze/source=/year=/month=/day=/hour=/minute=/<name>.json``
    A *loose* (uncompacted) file. Any collector may write one, and a later file with the same name overwrites it.
``packed/layer=bronze/source=/year=/month=/day=/<n>-of-<count>.json.gz``
    A *pack*, which holds many files from a compacted day, one per line. Files are assigned to packs by path.
``arrivals/``
    A log of the paths written by this library, consumed by streaming jobs.

Every change to the lake atomically replaces one file, and a loose file takes precedence over its packed copy. There is
therefore no commit to complete or roll back: wherever a job stops, readers see each file exactly once and in full.

Partition values are parsed from the paths as strings. Spark's partition discovery would turn ``04`` into 4, and would
reject the whole lake because of one misplaced file.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, substring_index

from ridelake.functions.clock import TimeRange, get_time_range
from ridelake.functions.convert import folder_time
from ridelake.functions.sql_text import identifier, literal, run_query
from ridelake.operators.keyed import with_join_hint
from ridelake.sources.file_source import define_file_tables
from ridelake.sources.objects import (
    ObjectStore,
    find_files,
    list_files,
    read_files,
    read_folders,
    limit_arrow_batch_size,
    escape_path,
    list_subfolders,
    write_files,
)
from ridelake.sources.storage import HadoopFolder
from ridelake.sources.workspace import checkpoint, generate_unique_name

BRONZE_LAYER = "layer=bronze"
PACKED_FOLDER = "packed"
FOLDER_COLUMNS = ("year", "month", "day", "hour", "minute")
MINUTE_FOLDER_PATTERN = "/".join(f"{column}=([^/]+)" for column in FOLDER_COLUMNS)
IS_NOT_BLANK = r"line RLIKE '\\S'"

_ARRIVALS_FOLDER = "arrivals"
_DATA_FILE_PATTERN = rf"{BRONZE_LAYER}/source=[^/]+/{MINUTE_FOLDER_PATTERN}/[^/]+\.json"
_IS_DATA_FILE = "path RLIKE " + literal(rf"^{_DATA_FILE_PATTERN}\z")
_PARSE_PACKED_FILE_SQL = "from_json(value, 'path STRING, size BIGINT, modified BIGINT, content STRING', map('mode', 'FAILFAST'))"
_DAYS_PER_TASK = 8


class Lake:
    """The lake whose ``layer=bronze`` folder lies in ``root``.

    Its files come as rows of ``path``, ``size``, ``modified``, ``content``, ``source``, the folder values and
    ``file_name``. The driver sees the names of days and packs only.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.home = HadoopFolder(spark, root)
        self.objects = ObjectStore(self.home.root)

    def store(self, files: DataFrame, *log_columns: str) -> DataFrame:
        """Write each row's ``content`` to its ``path``, overwriting any existing file.

        Appends the paths and ``log_columns`` to the arrival log and returns those rows, read back from the log.
        """
        written_df = write_files(
            files.select("path", "content", *log_columns), self.objects
        )
        log_path = self.home.path(
            f"{_ARRIVALS_FOLDER}/{generate_unique_name('stored')}"
        )
        with limit_arrow_batch_size(files.sparkSession):
            written_df.write.parquet(log_path)
        return files.sparkSession.read.schema(written_df.schema).parquet(log_path)

    def day_folders(
        self, source: str, period: TimeRange | None = None, packed: bool = False
    ) -> dict[str, date | None]:
        """Map each of the source's loose or packed day folders to its date, or to None if the date is invalid."""
        folder = (
            f"{PACKED_FOLDER}/{_source_folder(source)}"
            if packed
            else _source_folder(source)
        )
        if period is None:
            return {
                name: _parse_folder_date(name)
                for name in self.home.glob(f"{folder}/year=*/month=*/day=*")
            }
        start_date = period.start.date().replace(day=1)
        end_date = period.end.date()
        months = {
            name: _parse_folder_date(f"{name}/day=1")
            for name in self.home.glob(f"{folder}/year=*/month=*")
        }
        months_in_range = [
            name
            for name, start in months.items()
            if start and start_date <= start <= end_date
        ]
        days = {
            name: _parse_folder_date(name)
            for month in months_in_range
            for name in self.home.glob(f"{month}/day=*")
        }
        return {
            name: day
            for name, day in days.items()
            if day and period.overlaps(TimeRange.of_days(day, day))
        }

    def listing(self, source: str, period: TimeRange | None = None) -> DataFrame:
        """List the loose data files without reading them. Minute partitions outside ``period`` are pruned."""
        return self._listing_of(self._minute_folders(source, period))

    def _minute_folders(self, source: str, period: TimeRange | None) -> DataFrame:
        day_paths = [unquote(name) for name in self.day_folders(source, period)]
        indices_df = self.spark.range(
            len(day_paths), numPartitions=len(day_paths) // _DAYS_PER_TASK + 1
        )
        days_df = indices_df.select(
            lit(day_paths).cast("array<string>")[col("id").cast("int")].alias("path")
        )
        minutes_df = _filter_by_period(
            _with_path_columns(list_subfolders(days_df, self.objects, depth=2)), period
        )
        num_partitions = max(len(day_paths), self.spark.sparkContext.defaultParallelism)
        return minutes_df.repartition(num_partitions)

    def _listing_of(self, minute_folders: DataFrame) -> DataFrame:
        return _with_path_columns(
            list_files(minute_folders, self.objects).filter(_IS_DATA_FILE)
        )

    def read(self, listing: DataFrame) -> DataFrame:
        """Read each file in ``listing`` into a ``content`` column."""
        return read_files(listing, self.objects)

    def packs(self, source: str, period: TimeRange | None = None) -> dict[str, int]:
        """Return the modification time of each pack for the days that overlap ``period``."""
        days = self.day_folders(source, period, packed=True)
        return {
            name: mtime
            for day in days
            for name, mtime in self.home.modification_times(f"{day}/*.json.gz").items()
        }

    def unpack(
        self,
        packs: Iterable[str],
        loose_listing: DataFrame,
        period: TimeRange | None = None,
    ) -> DataFrame:
        """Read the files within ``period`` from ``packs``, with a ``pack`` column, excluding any in ``loose_listing``."""
        packs = list(packs)
        lines_df = self.spark.read.text([self.home.path(name) for name in packs])
        files_df = lines_df.selectExpr(
            f"inline(array({_PARSE_PACKED_FILE_SQL}))", "_metadata.file_path AS pack"
        )
        files_df = _filter_by_period(_with_path_columns(files_df), period)
        if not packs:
            return files_df
        days = {
            name.removeprefix(f"{PACKED_FOLDER}/").rpartition("/")[0] for name in packs
        }
        superseded_df = checkpoint(
            loose_listing.filter(
                substring_index("path", "/hour=", 1).isin(days)
            ).select("path")
        )
        return files_df.join(
            with_join_hint(superseded_df, superseded_df.count()), "path", "left_anti"
        )

    def files(self, source: str, period: TimeRange | None = None) -> DataFrame:
        """Read the source's loose and packed data files, optionally only those whose partition time is in ``period``."""
        return self.files_with_packs(source, period).drop("pack")

    def files_with_packs(
        self, source: str, period: TimeRange | None = None
    ) -> DataFrame:
        """Return ``files`` with a ``pack`` column naming the containing pack, or null for a loose file."""
        minutes_df = self._minute_folders(source, period)
        packs = self.packs(source, period)
        loose_df = read_folders(minutes_df, self.objects, _DATA_FILE_PATTERN)
        files_df = loose_df.selectExpr(
            "* EXCEPT (content)",
            *_path_column_exprs(),
            "content",
            "string(NULL) AS pack",
        )
        return (
            files_df.unionByName(
                self.unpack(packs, self._listing_of(minutes_df), period)
            )
            if packs
            else files_df
        )

    def lines(self, source: str, period: TimeRange | None = None) -> DataFrame:
        """Return the non-blank lines of ``files``."""
        return split_lines(self.files(source, period)).filter(IS_NOT_BLANK)

    def stream_arrivals(self, source: str) -> DataFrame:
        """Stream the ``path`` of every data file written by ``store``, listing only the arrival log."""
        self.home.make(_ARRIVALS_FOLDER)
        reader = self.spark.readStream.schema("path STRING").option(
            "recursiveFileLookup", True
        )
        paths_df = reader.parquet(self.home.path(_ARRIVALS_FOLDER)).filter(
            _IS_DATA_FILE
        )
        return paths_df.filter(col("path").startswith(f"{_source_folder(source)}/"))

    def files_at(self, source: str, paths: DataFrame) -> DataFrame:
        """Read the current version of each distinct file in ``paths``. Packs are opened only for files not found loose."""
        requested_df = (
            paths.select("path")
            .repartition(self.spark.sparkContext.defaultParallelism, "path")
            .distinct()
        )
        loose_df = _with_path_columns(find_files(requested_df, self.objects))
        if not self.home.exists(f"{PACKED_FOLDER}/{_source_folder(source)}"):
            return self.read(loose_df)
        loose_df = checkpoint(loose_df)
        missing_df = requested_df.join(loose_df, "path", "left_anti")
        period = get_time_range(_with_path_columns(missing_df), expr(folder_time()))
        packed_df = self.unpack(
            self.packs(source, period) if period else [], loose_df
        ).join(missing_df, "path", "left_semi")
        return self.read(loose_df).unionByName(packed_df.drop("pack"))

    def files_query(self, prefix: str, depth: int, namespace: str = "default") -> str:
        """Build SQL for a view of the ``.json`` files ``depth`` levels below ``prefix``, re-listed on every query.

        Tasks list and read the loose files through tables created in ``namespace``. Besides ``path`` and ``content``,
        the view exposes ``stored``, the physical location of the file or its pack. Filtering on ``stored`` prunes packs
        without opening them. It matches ``path`` down to the day partition.
        """
        folder = escape_path(prefix.strip("/"))
        pack_folder = "/".join([PACKED_FOLDER, *folder.split("/")[:2]])
        self.home.make(folder)
        self.home.make(pack_folder)
        tables = define_file_tables(
            self.spark, namespace, self.home.root, folder, depth, pack_folder
        )
        loose_files_table, loose_paths_table, compaction_table = tables
        # Spark lists the packs before tasks list the loose files, so files compacted in between would be missed.
        return f"""
            WITH packed AS (
                SELECT substr({self._relative_path()}, {len(PACKED_FOLDER) + 2}) AS stored, inline(array({_PARSE_PACKED_FILE_SQL}))
                FROM text.{identifier(self.home.path(pack_folder))} WITH (recursiveFileLookup = true)
            ), listed AS (
                SELECT zeroifnull(unix_millis(max(modificationTime))) AS last_seen
                FROM binaryFile.{identifier(self.home.path(pack_folder))} WITH (recursiveFileLookup = true)
            ), missed AS (
                SELECT IF(last_packed > last_seen, raise_error('the lake was compacted during the query'), '') AS path
                FROM {compaction_table} CROSS JOIN listed
            )
            SELECT path AS stored, path, path AS content FROM missed WHERE length(path) > 0
            UNION ALL
            SELECT path AS stored, path, content FROM {loose_files_table}
            UNION ALL
            SELECT stored, path, content FROM packed LEFT ANTI JOIN {loose_paths_table} USING (path)
            WHERE startswith(path, {literal(prefix.strip("/") + "/")})"""

    def lines_query(self, source: str, namespace: str = "default") -> str:
        """Build SQL for a view of ``lines``. Filters on ``year``, ``month`` and ``day`` prune packs before parsing."""
        files_sql = self.files_query(
            _source_folder(source), len(FOLDER_COLUMNS), namespace
        )
        subquery = (
            f"(SELECT *, {', '.join(_path_column_exprs('stored'))} FROM ({files_sql}))"
        )
        return f"SELECT * FROM ({split_lines_query(subquery)}) WHERE {_IS_DATA_FILE} AND {IS_NOT_BLANK}"

    def _relative_path(self) -> str:
        """Build SQL for the scanned file's relative path, decoding both URI escaping and file name escaping."""
        encoded_path = f"substr(_metadata.file_path, {len(self.home.uri) + 2})"
        return f"url_decode(regexp_replace(replace({encoded_path}, '+', '%2B'), '%25(?=[0-7][0-9A-F])', '%'))"


def split_lines(files: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per ``line``, with a 1-based ``line_no``. Blank lines are included."""
    return run_query(files, split_lines_query)


def split_lines_query(files: str) -> str:
    return rf"""
        SELECT * EXCEPT (content, place), place + 1L AS line_no
        FROM {files} LATERAL VIEW posexplode(split(content, '\n')) AS place, line"""


def _source_folder(source: str) -> str:
    return f"{BRONZE_LAYER}/source={source}"


def _parse_folder_date(folder: str) -> date | None:
    date_match = re.search(r"year=(\d+)/month=(\d+)/day=(\d+)\Z", folder, re.ASCII)
    try:
        return date(*map(int, date_match.groups())) if date_match else None
    except (ValueError, OverflowError):
        return None


def _path_column_exprs(day_path_column: str = "path") -> list[str]:
    """Build SQL for the partition columns and file name. Levels down to the day are parsed from ``day_path_column``."""
    levels = zip(
        ("source", *FOLDER_COLUMNS), [day_path_column] * 4 + ["path"] * 2, strict=True
    )
    partition_exprs = (
        f"substr(split_part({path_column}, '/', {depth}), {len(column) + 2}) AS {column}"
        for depth, (column, path_column) in enumerate(levels, start=2)
    )
    return [*partition_exprs, "substring_index(path, '/', -1) AS file_name"]


def _with_path_columns(files: DataFrame) -> DataFrame:
    return files.selectExpr("*", *_path_column_exprs())


def _filter_by_period(files: DataFrame, period: TimeRange | None) -> DataFrame:
    return files.filter(period.holds(expr(folder_time()))) if period else files
