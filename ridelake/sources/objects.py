"""List, read and overwrite many small, individually named files from Spark tasks.

Spark's writers generate their own file names, and its readers hold every file's status on the driver and skip empty
files. Tasks therefore access these files through Arrow's file systems: a shared local folder, S3, GCS or HDFS.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from functools import cached_property
from itertools import batched, chain
from posixpath import dirname
from secrets import token_hex
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ridelake.session import default_setting, pickle_module_by_value

pickle_module_by_value(__name__)

RETIRED_FOLDER = "_retired"
MAX_BATCH_FILES = 2048

# Characters stored percent-encoded because they would hide a file from Spark, break its readers or allow path traversal.
_UNSAFE_CHAR_PATTERN = re.compile(r"[._%:\\\x00-\x1f](?<![^/][._])")
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)
_OBJECT_STORE_TYPES = ("s3", "gcs", "abfs")
_PARALLEL_REQUESTS = 16
_MAX_BATCH_BYTES = 1 << 21


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and the path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def escape_path(path: str) -> str:
    return _UNSAFE_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", path)


class ObjectStore:
    """File access for use inside a task. All paths are relative to ``root``."""

    def __init__(self, root: str) -> None:
        self.root = root
        self._last_folder: str | None = None

    @cached_property
    def _connection(self) -> tuple[FileSystem, str]:
        return resolve_file_system(self.root)

    @property
    def _files(self) -> FileSystem:
        return self._connection[0]

    def _full(self, path: str) -> str:
        return f"{self._connection[1]}/{escape_path(path)}"

    def children(self, folder: str) -> Iterator[tuple[str, FileInfo]]:
        for child in self._files.get_file_info(
            FileSelector(self._full(folder), allow_not_found=True)
        ):
            if not child.base_name.startswith((".", "_")):
                yield f"{folder}/{unquote(child.base_name)}", child

    def children_of_all(self, folders: Iterable[str]) -> Iterator[tuple[str, FileInfo]]:
        """Yield the entries of all ``folders``, holding only one batch of concurrent listings in memory."""
        for chunk in batched(
            folders, 1 if self._files.type_name == "local" else _PARALLEL_REQUESTS
        ):
            yield from chain.from_iterable(
                self.each(lambda folder: list(self.children(folder)), chunk)
            )

    def status(self, path: str) -> FileInfo:
        return self._files.get_file_info(self._full(path))

    def read(self, path: str) -> bytes | None:
        """Return the file's content, or None if it does not exist."""
        return self._read(self._full(path))

    def replace(self, path: str, content: bytes) -> None:
        """Write a file so that readers never see partial content. Skip the write if the content is unchanged.

        Object store writes are already atomic. Elsewhere, a hidden temporary file is renamed over the target.
        Folders are never renamed.
        """
        full_path = self._full(path)
        existing_content = (
            self.read(path)
            if self._files.get_file_info(full_path).type != FileType.NotFound
            else None
        )
        if existing_content == content:
            return
        if self._files.type_name in _OBJECT_STORE_TYPES:
            self._write(full_path, content)
            return
        temp_path = self.draft(path, content)
        if existing_content is not None and self._files.type_name == "hdfs":
            # Arrow cannot rename over an existing file on HDFS, so the file is briefly missing.
            self.retire(path, existing_content)
        self._files.move(temp_path, full_path)

    def replace_all(self, files: Sequence[tuple[str, bytes]]) -> None:
        self.each(lambda file: self.replace(*file), files)

    def draft(self, path: str, content: bytes) -> str:
        """Write ``content`` to a hidden temporary file next to ``path`` and return its full path."""
        folder = dirname(self._full(path))
        if folder != self._last_folder:
            self._files.create_dir(folder)
            self._last_folder = folder
        return self._write(f"{folder}/.{token_hex(16)}.draft", content)

    def retire(self, path: str, content: bytes) -> None:
        """Archive a file under ``RETIRED_FOLDER`` if it still matches ``content``. Nothing is deleted."""
        if self.read(path) != content:
            return
        archive_path = f"{self._connection[1]}/{RETIRED_FOLDER}/{escape_path(path)}.{uuid4().hex[:12]}"
        self._files.create_dir(dirname(archive_path))
        self._files.move(self._full(path), archive_path)
        if self._read(archive_path) != content and self.read(path) is None:
            self._files.move(archive_path, self._full(path))

    def each[T, R](self, request: Callable[[T], R], items: Iterable[T]) -> list[R]:
        """Apply ``request`` to each item, concurrently on remote stores, where latency dominates small-file I/O."""
        if self._files.type_name == "local":
            return list(map(request, items))
        with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
            return list(pool.map(request, items))

    def _read(self, full_path: str) -> bytes | None:
        try:
            with self._files.open_input_file(full_path) as file:
                return file.read()
        except FileNotFoundError:
            return None

    def _write(self, full_path: str, content: bytes) -> str:
        with self._files.open_output_stream(full_path, compression=None) as file:
            file.write(content)
        return full_path


def list_subfolders(folders: DataFrame, store: ObjectStore, depth: int) -> DataFrame:
    """Return the ``path`` of each subfolder ``depth`` levels below ``folders``."""

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["path"].to_pylist()
            for _ in range(depth):
                listings = store.each(
                    lambda folder: list(store.children(folder)), paths
                )
                paths = [
                    path
                    for listing in listings
                    for path, child in listing
                    if child.type == FileType.Directory
                ]
            yield pa.record_batch({"path": pa.array(paths, pa.string())})

    return folders.select("path").mapInArrow(list_partition, "path STRING")


def list_files(folders: DataFrame, store: ObjectStore) -> DataFrame:
    """List ``path``, ``size`` and ``modified`` (epoch milliseconds) of each file directly in ``folders``, even if empty."""

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = store.children_of_all(
            folder for batch in batches for folder in batch["path"].to_pylist()
        )
        return map(_to_listing_batch, batched(entries, MAX_BATCH_FILES))

    return folders.select("path").mapInArrow(
        list_partition, from_arrow_schema(_LISTING_SCHEMA)
    )


def find_files(paths: DataFrame, store: ObjectStore) -> DataFrame:
    """Return the same metadata as ``list_files`` for each ``path`` that is an existing file."""

    def stat_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_paths in (batch["path"].to_pylist() for batch in batches):
            yield _to_listing_batch(
                zip(batch_paths, store.each(store.status, batch_paths), strict=True)
            )

    return paths.select("path").mapInArrow(
        stat_partition, from_arrow_schema(_LISTING_SCHEMA)
    )


def _to_listing_batch(found: Iterable[tuple[str, FileInfo]]) -> pa.RecordBatch:
    files = [
        {"path": path, "size": info.size, "modified": info.mtime_ns // 1_000_000}
        for path, info in found
        if info.is_file
    ]
    return pa.RecordBatch.from_pylist(files, _LISTING_SCHEMA)


def read_files(listing: DataFrame, store: ObjectStore) -> DataFrame:
    """Add each listed file's ``content``. The query fails if a file was removed after it was listed."""
    schema = StructType([*listing.schema]).add("content", "string")
    return listing.mapInArrow(
        lambda batches: read_content_batches(batches, store), schema
    )


def read_folders(folders: DataFrame, store: ObjectStore, pattern: str) -> DataFrame:
    """Combine ``list_files`` and ``read_files`` in one step for the files whose path fully matches ``pattern``.

    Spark uses a separate worker for each Python operator in a task, so two steps would take twice the memory.
    """
    matches_pattern = re.compile(pattern).fullmatch

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = store.children_of_all(
            folder for batch in batches for folder in batch["path"].to_pylist()
        )
        matching_entries = (
            (path, info) for path, info in entries if matches_pattern(path)
        )
        return read_content_batches(
            map(_to_listing_batch, batched(matching_entries, MAX_BATCH_FILES)), store
        )

    return folders.select("path").mapInArrow(
        read_partition, from_arrow_schema(_LISTING_SCHEMA).add("content", "string")
    )


def read_content_batches(
    listings: Iterable[pa.RecordBatch], store: ObjectStore
) -> Iterator[pa.RecordBatch]:
    """Split listing batches by file size and append ``content``. This is the per-task work of ``read_files``."""

    def read_content(path: str) -> bytes:
        if (content := store.read(path)) is None:
            raise FileNotFoundError(f"{store.root}/{path}")
        return content

    for batch in listings:
        chunk_size = max(_MAX_BATCH_BYTES // max([1, *batch["size"].to_pylist()]), 1)
        for chunk in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            yield chunk.append_column(
                "content",
                _decode_utf8(store.each(read_content, chunk["path"].to_pylist())),
            )


def _decode_utf8(contents: list[bytes]) -> pa.Array:
    """Convert bytes to an Arrow string array, replacing invalid UTF-8 sequences.

    Valid UTF-8 is cast directly, since a Python string takes up to four bytes per character.
    """
    try:
        return pa.array(contents, pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([content.decode(errors="replace") for content in contents])


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the size of Arrow batches sent to Python, since a task holds several copies of its batch."""
    return default_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_MAX_BATCH_BYTES)
    )


def write_files(files: DataFrame, store: ObjectStore) -> DataFrame:
    """Lazily write each row's ``content`` to its ``path``, which must be unique, and return the other columns.

    Task retries are idempotent. Evaluate the result within ``limit_arrow_batch_size``.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            store.replace_all(
                list(
                    zip(
                        batch["path"].to_pylist(),
                        batch["content"].cast(pa.binary()).to_pylist(),
                    )
                )
            )
            yield batch.drop_columns("content")

    return files.mapInArrow(write_partition, files.drop("content").schema)
