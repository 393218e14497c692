import base64
import gzip
import hashlib
import random
import re
import tracemalloc
import zlib

import pytest
from pyspark.errors import PythonException

from ridelake.llm import warc
from ridelake.llm.page_archive import build_page_chunks, build_page_index
from ridelake.llm.warc import read_archives, write_archives
from tests.llm.made_up import sorted_rows, table, with_clashing_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
CHUNKS_SCHEMA = "record_id STRING, chunk_no BIGINT, data BINARY"
LONG_PAYLOAD = "".join(random.Random(12).choices("abcdé😀\r\n", k=5000))
NESTED_WARC_PAYLOAD = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n\0"
ROWS = [
    (1, "http://a.example/", LONG_PAYLOAD),
    (2, "http://b.example/", LONG_PAYLOAD),
    (3, "http://c.example/a b\r\nWARC-Type: forged", NESTED_WARC_PAYLOAD),
    (4, None, None),
    (5, "http://e.example/", ""),
    *[(6, "http://f.example/", "twice")] * 2,
    (None, "http://g.example/", LONG_PAYLOAD),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_index_row(page_id, html, refers_to=None):
    return (
        page_id,
        len(html.encode()),
        digest(html.encode()),
        "revisit" if refers_to else "response",
        refers_to,
        None,
    )


def members(path):
    compressed = path.read_bytes()
    while compressed:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(compressed)
        compressed = decompressor.unused_data


def make_resource_record(record_id, payload, declared_digest=None):
    fields = f"WARC-Type: resource\r\nwarc-record-id: {record_id}\r\nWARC-Payload-Digest: sha1:{declared_digest or digest(payload)}"
    return (
        f"WARC/1.0\r\n{fields}\r\ncontent-length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "odd name%20"
    chunks = build_page_chunks(
        with_clashing_columns(table(spark, ROWS, PAGES_SCHEMA)), chunk_bytes=999
    )
    assert sum(
        row.records
        for row in write_archives(chunks, str(path), archive_bytes=900).collect()
    ) == len(ROWS)
    return path


def test_duplicate_payloads_become_revisit_records_referring_to_largest_id(
    spark, folder
):
    expected = [
        make_index_row(1, LONG_PAYLOAD, 2),
        make_index_row(2, LONG_PAYLOAD),
        make_index_row(None, LONG_PAYLOAD, 2),
        make_index_row(3, NESTED_WARC_PAYLOAD),
    ]
    expected += [
        make_index_row(4, "", 5),
        make_index_row(5, ""),
        make_index_row(6, "twice"),
        make_index_row(6, "twice", 6),
    ]
    assert sorted_rows(
        build_page_index(read_archives(spark, str(folder), chunk_bytes=700)).drop("url")
    ) == sorted_rows(expected)


def test_archives_are_well_formed_when_parsed_independently(folder):
    files = list(folder.iterdir())
    assert len(files) > 1 and all(path.name.endswith(".warc.gz") for path in files)
    payloads, record_ids = [], set()
    for record in (record for path in files for record in members(path)):
        header, body = record.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and fields["WARC-Type"] in ("response", "revisit")
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
        record_ids.add(fields["WARC-Record-ID"])
        payloads.append(body[:-4].split(b"\r\n\r\n", 1)[1].decode())
    assert len(record_ids) == len(ROWS)
    assert sorted(filter(None, payloads)) == sorted(
        [LONG_PAYLOAD, NESTED_WARC_PAYLOAD, "twice"]
    )


def test_chunks_have_running_digests_and_round_trip(spark, folder, tmp_path):
    chunks = read_archives(spark, str(folder), chunk_bytes=700)
    rows = chunks.collect()
    longest_record_id = max(rows, key=lambda row: row.chunk_no).record_id
    payload = b""
    for row in sorted(
        (row for row in rows if row.record_id == longest_record_id and row.chunk_no),
        key=lambda row: row.chunk_no,
    ):
        payload += row.data
        assert len(row.data) <= 700 and (row.payload_bytes, row.payload_digest) == (
            len(payload),
            digest(payload),
        )
        assert row.last == (payload == LONG_PAYLOAD.encode())

    write_archives(chunks, str(tmp_path))
    copied, original = (
        sorted(r for path in directory.iterdir() for r in members(path))
        for directory in (tmp_path, folder)
    )
    assert copied == original


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = table(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGES_SCHEMA,
    )
    write_archives(build_page_chunks(pages, min_revisit_bytes=3), str(tmp_path))
    expected = [
        make_index_row(1, "ab"),
        make_index_row(2, "ab"),
        make_index_row(3, "abc", 4),
        make_index_row(4, "abc"),
    ]
    assert (
        sorted_rows(build_page_index(read_archives(spark, str(tmp_path))).drop("url"))
        == expected
    )


def test_reports_corruption_and_preserves_preceding_records(spark, tmp_path):
    # These archives are corrupted on purpose.
    payload = random.Random(13).randbytes(4000)
    (tmp_path / "a.warc").write_bytes(
        make_resource_record("good", b"one")
        + make_resource_record("altered", b"two", digest(b"2"))
        + b"junk\n"
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(make_resource_record("whole", payload))
        + gzip.compress(make_resource_record("cut", payload))[:2000]
    )
    (tmp_path / "c.warc.gz").write_bytes(b"no gzip at all")
    (tmp_path / "d.warc.gz").touch()
    last_chunks = (
        read_archives(spark, str(tmp_path)).filter("last").select("record_id", "fault")
    )
    expected_faults = [
        ("good", None),
        ("altered", "digest_mismatch"),
        ("whole", None),
        ("cut", "truncated"),
    ]
    assert sorted_rows(last_chunks) == sorted_rows(
        expected_faults + [(None, "unreadable")] * 3
    )


def test_record_with_missing_chunk_is_not_committed(spark, tmp_path):
    header = make_resource_record("r", b"abcdef")[:-10]
    with pytest.raises(PythonException, match="Content-Length"):
        write_archives(
            table(spark, [("r", 0, header), ("r", 2, b"def")], CHUNKS_SCHEMA),
            str(tmp_path),
        )
    assert read_archives(spark, str(tmp_path)).isEmpty()


def test_reads_oversized_record_with_bounded_memory(tmp_path):
    payload_bytes = 64 << 20
    (tmp_path / "big.warc.gz").write_bytes(
        gzip.compress(make_resource_record("big", bytes(payload_bytes)), 1)
    )
    tracemalloc.start()
    chunk_metadata = [
        chunk[3:]
        for chunk in warc._read_archive(str(tmp_path / "big.warc.gz"), warc.CHUNK_BYTES)
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert chunk_metadata[-1] == (
        payload_bytes,
        digest(bytes(payload_bytes)),
        True,
        None,
    )
    assert peak_bytes < payload_bytes / 8
