"""Read and write WARC archives (ISO 28500) as a table of record chunks.

Each row has a ``record_id``, a ``chunk_no`` and ``data``. Chunk 0 holds the record header and, if the record wraps an
HTTP message, the HTTP headers. Chunks 1 and up hold the payload. Reads and writes stream chunk by chunk, so a record of
any size passes through tasks, shuffles and Parquet files without being fully loaded into memory.

Tasks open the archives with Arrow's file systems, so the folder may be on a shared local mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    substring_index,
    trim,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ridelake.sources.objects import resolve_file_system
from ridelake.sources.storage import HadoopFolder
from ridelake.sources.workspace import checkpoint

CHUNK_BYTES = 1 << 20

_MAX_HEADER_BYTES = 1 << 20
_BATCH_BYTES = 1 << 23
_GZIP_WBITS = 31
_RECORD_END = b"\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FIELD = re.compile(rb"\n([^:\s]+):[ \t]*([^\r\n]*)")
_READ_CHUNKS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "data": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "last": pa.bool_(),
        "fault": pa.string(),
    }
)


def header_field(header_chunk: Column, name: str) -> Column:
    """Extract a WARC header field from the ``data`` of chunk 0, or null if it is missing or empty."""
    header = substring_index(
        make_valid_utf8(header_chunk.cast("string")), "\r\n\r\n", 1
    )
    return nullif(
        trim(regexp_extract(header, rf"(?i)\n\Q{name}\E:([^\r\n]*)", 1)), lit("")
    )


def write_archives(
    chunks: DataFrame, folder: str, archive_bytes: int = 1 << 30, compression: int = 1
) -> DataFrame:
    """Write records to new files in ``folder``, one gzip member per record; return ``archive`` and ``records``.

    Chunks may arrive in any order. Duplicate chunks are written once, and payload chunks of revisit records are skipped.
    The job fails if a record's chunks do not add up to its ``Content-Length``. Empty input produces no files. The
    writer rolls over to a new file after the record that brings the current one to ``archive_bytes``.

    Each file is renamed into place only once complete, and a retried task writes the same records under the same names.
    A lost executor therefore leaves at most a hidden temporary file, which readers skip.
    """
    target = HadoopFolder(chunks.sparkSession, folder)
    target.make(".")
    root, run_id = target.root, uuid4().hex[:12]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_file_system(root)
        rows = chain.from_iterable(
            zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
        )
        records = (record for _, record in groupby(rows, itemgetter(0)))
        for file_index, first_record in enumerate(records):
            name = (
                f"{run_id}-{TaskContext.get().partitionId():05}-{file_index:04}.warc.gz"
            )
            temp_name = f".{uuid4().hex}.draft"
            with fs.open_output_stream(
                f"{base_path}/{temp_name}", compression=None, buffer_size=CHUNK_BYTES
            ) as archive:
                for count, record in enumerate(chain([first_record], records), 1):
                    _write_record(archive, record, compression)
                    if archive.tell() >= archive_bytes:
                        break
            fs.move(f"{base_path}/{temp_name}", f"{base_path}/{name}")
            yield pa.record_batch({"archive": [f"{root}/{name}"], "records": [count]})

    sorted_chunks = chunks.select("record_id", "chunk_no", "data").repartition(
        "record_id"
    )
    sorted_chunks = sorted_chunks.sortWithinPartitions("record_id", "chunk_no")
    return checkpoint(
        sorted_chunks.mapInArrow(write_partition, "archive STRING, records BIGINT")
    )


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Recursively read all ``.warc`` and ``.warc.gz`` files under ``folder`` as chunks, with their ``archive`` path.

    Each chunk carries the cumulative ``payload_bytes`` and base32 SHA-1 ``payload_digest``, so the chunk flagged
    ``last`` describes the full payload. Its ``fault`` is ``truncated``, ``digest_mismatch`` or null. Reading a corrupt
    file stops at the point of corruption and emits a final row with a null record ID and the fault ``unreadable``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        return _batch_chunks(
            (path, *chunk)
            for path in paths
            for chunk in _read_archive(path, chunk_bytes)
        )

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return (
        reader.load(folder)
        .select("path")
        .mapInArrow(read_partition, from_arrow_schema(_READ_CHUNKS_SCHEMA))
    )


def _fields(header: bytes) -> dict[bytes, bytes]:
    return {
        name.lower(): value.rstrip() for name, value in _HEADER_FIELD.findall(header)
    }


def _write_record(
    archive: pa.NativeFile, chunks: Iterable[tuple[str, int, bytes]], compression: int
) -> None:
    unique_chunks = (
        next(duplicates) for _, duplicates in groupby(chunks, itemgetter(1))
    )
    record_id, chunk_no, header_chunk = next(unique_chunks)
    blank_line = _BLANK_LINE.search(header_chunk or b"")
    if chunk_no != 0 or not blank_line:
        raise ValueError(f"record {record_id} has no header in chunk 0")
    fields = _fields(header_chunk[: blank_line.start()])

    compressor = zlib.compressobj(compression, wbits=_GZIP_WBITS)
    archive.write(compressor.compress(header_chunk))
    bytes_written = len(header_chunk) - blank_line.end()
    if fields.get(b"warc-type") != b"revisit":
        for _, _, data in unique_chunks:
            archive.write(compressor.compress(data))
            bytes_written += len(data)
    if fields.get(b"content-length") != b"%d" % bytes_written:
        raise ValueError(
            f"the chunks of record {record_id} hold {bytes_written} bytes, which is not its Content-Length"
        )
    archive.write(compressor.compress(_RECORD_END) + compressor.flush())


def _read_archive(path: str, chunk_bytes: int) -> Iterator[tuple]:
    fs, file_path = resolve_file_system(path)
    with fs.open_input_stream(file_path, compression=None) as raw_stream:
        stream = io.BufferedReader(
            _GzipMemberReader(raw_stream) if file_path.endswith(".gz") else raw_stream
        )
        while line := stream.readline(_MAX_HEADER_BYTES):
            if not line.strip():
                continue
            header = line + _read_header(stream, _MAX_HEADER_BYTES)
            fields = _fields(header)
            if (
                not line.startswith(b"WARC/")
                or not fields.get(b"content-length", b"").isdigit()
            ):
                break
            yield from _read_record(stream, header, fields, chunk_bytes)
        if line or getattr(stream.raw, "damaged", False):
            yield None, 0, b"", 0, None, True, "unreadable"


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next blank line, stopping after at most ``max_bytes`` bytes."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _read_record(
    stream: BinaryIO, header: bytes, fields: dict[bytes, bytes], chunk_bytes: int
) -> Iterator[tuple]:
    record_id = fields.get(b"warc-record-id", b"").decode(errors="replace")
    length = int(fields[b"content-length"])
    is_http = fields.get(b"content-type", b"").lower().startswith(b"application/http")
    http_header = (
        _read_header(stream, min(length, _MAX_HEADER_BYTES)) if is_http else b""
    )
    length -= len(http_header)

    chunk_no = 0
    data = header + http_header
    bytes_read = 0
    digest = hashlib.sha1()
    while next_chunk := stream.read(min(chunk_bytes, length - bytes_read)):
        yield record_id, chunk_no, data, bytes_read, base64.b32encode(
            digest.digest()
        ).decode(), False, None
        chunk_no = chunk_no + 1
        data = next_chunk
        bytes_read = bytes_read + len(next_chunk)
        digest.update(data)

    actual_digest = base64.b32encode(digest.digest())
    algorithm, _, expected_digest = (
        fields.get(b"warc-payload-digest", b"").upper().partition(b":")
    )
    can_verify = algorithm == b"SHA1" and fields.get(b"warc-type") != b"revisit"
    mismatch = can_verify and expected_digest not in (
        actual_digest,
        digest.hexdigest().upper().encode(),
    )
    fault = (
        "truncated" if bytes_read < length else "digest_mismatch" if mismatch else None
    )
    yield record_id, chunk_no, data, bytes_read, actual_digest.decode(), True, fault


def _batch_chunks(chunks: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Group chunks into record batches holding about ``_BATCH_BYTES`` of data each."""
    data_index = _READ_CHUNKS_SCHEMA.get_field_index("data")
    for first_chunk in chunks:
        rows, size = [], 0
        for row in chain([first_chunk], chunks):
            rows.append(row)
            size += len(row[data_index])
            if size >= _BATCH_BYTES:
                break
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_READ_CHUNKS_SCHEMA
        )


class _GzipMemberReader(io.RawIOBase):
    """Decompress concatenated gzip members. Corrupt input sets ``damaged`` and ends the stream; I/O errors propagate."""

    def __init__(self, stored: BinaryIO) -> None:
        self._stored = stored
        self._member = None
        self._input = b""
        self.damaged = False

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self.damaged:
            compressed = self._input or self._stored.read(1 << 15)
            if not compressed and not self._member:
                break
            decompressor = self._member or zlib.decompressobj(_GZIP_WBITS)
            try:
                content = decompressor.decompress(compressed, len(buffer))
                self.damaged = not (compressed or content or decompressor.eof)
            except zlib.error:
                self.damaged = True
            self._member, self._input = (
                (None, decompressor.unused_data)
                if decompressor.eof
                else (decompressor, decompressor.unconsumed_tail)
            )
        buffer[: len(content)] = content
        return len(content)
