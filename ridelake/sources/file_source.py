"""A Python data source that exposes folders of many small files as catalog tables.

Spark's built-in file sources hold every file's status on the driver. Here the driver lists only folders, and tasks list
and read the files. Filters are not pushed down, because Spark plans a Python source once for all its uses in a query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched
from urllib.parse import unquote
from zlib import crc32

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from ridelake.functions.sql_text import identifier, literal
from ridelake.session import pickle_module_by_value
from ridelake.sources.objects import MAX_BATCH_FILES, ObjectStore, read_content_batches

pickle_module_by_value(__name__)

# Once the driver has listed this many folders, it leaves the deeper levels to the tasks.
_FOLDER_EXPANSION_LIMIT = 4096
_FOLDERS_PER_TASK = 32


class _RawNameStore(ObjectStore):
    """Uses file names exactly as stored, since escaping varies between writers. Skips the same hidden files as Spark."""

    def _full(self, path: str) -> str:
        return f"{self._connection[1]}/{path}"

    def children(self, folder: str) -> Iterator[tuple[str, FileInfo]]:
        for child in self._files.get_file_info(
            FileSelector(self._full(folder), allow_not_found=True)
        ):
            name = child.base_name
            if not name.startswith("." if "=" in name else (".", "_")):
                yield f"{folder}/{name}", child

    def folders_in(self, folder: str) -> list[str]:
        return [
            path
            for path, child in self.children(folder)
            if child.type == FileType.Directory
        ]

    def json_files(self, folder: str, depth: int) -> Iterator[dict]:
        if depth:
            for subfolder in self.folders_in(folder):
                yield from self.json_files(subfolder, depth - 1)
        else:
            entries = self.children(folder)
            yield from (
                {"path": path, "size": info.size}
                for path, info in entries
                if info.is_file and path.endswith(".json")
            )

    def last_change(self, folder: str) -> int:
        entries = self._files.get_file_info(
            FileSelector(self._full(folder), allow_not_found=True, recursive=True)
        )
        return max(
            (
                info.mtime_ns
                for info in entries
                if info.is_file and info.base_name.endswith(".json.gz")
            ),
            default=0,
        )


@dataclass
class _FilePartition(InputPartition):
    """Hash bucket ``number``, out of ``count``, of the files ``depth`` levels below ``folders``."""

    folders: list[str]
    depth: int
    number: int
    count: int
    last_packed: int


class _LooseFilesReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str], columns: list[str]) -> None:
        self.options = dict(options)
        self.columns = columns

    def partitions(self) -> list[_FilePartition]:
        """Assign a group of folders to each partition. If there are too few groups, split them by file path hash."""
        store, folders, depth = (
            _RawNameStore(self.options["root"]),
            [self.options["folder"]],
            int(self.options["depth"]),
        )
        last_packed = store.last_change(self.options["packs"])
        if self.columns == ["last_packed"]:
            return [_FilePartition([], 0, 0, 1, last_packed)]
        while depth and len(folders) < _FOLDER_EXPANSION_LIMIT:
            folders = sorted(
                path
                for subfolders in store.each(store.folders_in, folders)
                for path in subfolders
            )
            depth -= 1
        num_groups = math.ceil(len(folders) / _FOLDERS_PER_TASK) or 1
        num_buckets = (
            math.ceil(int(self.options["tasks"]) / num_groups) if folders else 1
        )
        return [
            _FilePartition(
                folders[group::num_groups], depth, bucket, num_buckets, last_packed
            )
            for group in range(num_groups)
            for bucket in range(num_buckets)
        ]

    def read(self, partition: _FilePartition) -> Iterator[pa.RecordBatch]:
        store = _RawNameStore(self.options["root"])
        if self.columns == ["last_packed"]:
            yield pa.record_batch({"last_packed": [partition.last_packed // 1_000_000]})
        files = (
            file
            for folder in partition.folders
            for file in store.json_files(folder, partition.depth)
        )
        bucket_files = (
            file
            for file in files
            if crc32(file["path"].encode()) % partition.count == partition.number
        )
        batches = (
            pa.RecordBatch.from_pylist(chunk)
            for chunk in batched(bucket_files, MAX_BATCH_FILES)
        )
        for batch in (
            read_content_batches(batches, store)
            if "content" in self.columns
            else batches
        ):
            paths = pa.array(map(unquote, batch["path"].to_pylist()), pa.string())
            yield batch.set_column(0, "path", paths).select(self.columns)
        if store.last_change(self.options["packs"]) != partition.last_packed:
            raise FileNotFoundError(
                f"{store.root} was compacted during the query; run it again"
            )


class LooseFilesDataSource(DataSource):
    """Reads each file's ``path`` and, if in the schema, ``content``; or only ``last_packed``, in epoch milliseconds."""

    @classmethod
    def name(cls) -> str:
        return "ridelake_files"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _LooseFilesReader(self.options, schema.fieldNames())


def register_file_source(spark: SparkSession) -> None:
    """Register the data source needed to read ``define_file_tables`` tables, including those from other sessions."""
    spark.dataSource.register(LooseFilesDataSource)


def define_file_tables(
    spark: SparkSession,
    namespace: str,
    root: str,
    folder: str,
    depth: int,
    pack_folder: str,
) -> list[str]:
    """Create tables for the ``.json`` files ``depth`` levels below ``folder``, their paths and the last compaction time.

    Returns table references, with options, for use in a ``FROM`` clause. Table names are derived from the arguments, so
    the call is idempotent. A query fails if files are compacted into ``pack_folder`` while it runs, as it might miss them.
    """
    register_file_source(spark)
    options = {"root": root, "folder": folder, "depth": depth, "packs": pack_folder}
    digest = sha256(repr(options).encode()).hexdigest()[:16]
    options["tasks"] = spark.sparkContext.defaultParallelism
    options_sql = ", ".join(
        f"{key} = {literal(str(value))}" for key, value in options.items()
    )
    schemas = {
        "files": "path STRING, content STRING",
        "paths": "path STRING",
        "packing": "last_packed BIGINT",
    }
    tables = {
        identifier(namespace, f"lake_{kind}_{digest}"): columns
        for kind, columns in schemas.items()
    }
    for table, columns in tables.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING {LooseFilesDataSource.name()}"
        )
    return [f"{table} WITH ({options_sql})" for table in tables]
