"""Convert web pages to WARC records with deduplicated payloads, and index those records."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    format_string,
    isnull,
    length,
    lit,
    lpad,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sequence,
    sha1,
    sha2,
    split,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
)

from ridelake.llm.corpus import text_or_empty
from ridelake.llm.warc import CHUNK_BYTES, header_field
from ridelake.operators.keyed import salted_join
from ridelake.sources.workspace import checkpoint

PAGE_ID_FIELD = "X-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def build_page_chunks(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Build one WARC record per (``page_id``, ``url``, ``html``) row, chunked for ``warc.write_archives``.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest ID becomes a response record and the rest become
    revisit records. Smaller payloads are stored as responses, but exact duplicate rows always become revisits.

    A null ID ranks last and is omitted from the header. A null URL becomes ``about:blank``, and spaces, tabs and line
    breaks in URLs are percent-encoded. Empty input produces no chunks.
    """
    payload = text_or_empty("html").cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("content")
    )
    captures = hashed.withColumn(
        "capture", _record_id(to_json(struct("page_id", "url", "content")))
    )

    chunk_numbers = sequence(
        lit(1), ceil(octet_length("payload") / chunk_bytes).cast("int")
    )
    exploded = captures.filter(octet_length("payload") > 0).withColumn(
        "chunk_no", explode(chunk_numbers)
    )
    chunk_data = substring(
        "payload", (col("chunk_no") - 1) * chunk_bytes + 1, chunk_bytes
    )
    bodies = exploded.select(
        col("capture").alias("record_id"), "chunk_no", chunk_data.alias("data")
    )

    header = _head(captured_at or datetime.now(UTC)).alias("data")
    headers = _assign_record_ids(captures, min_revisit_bytes).select(
        "record_id", lit(0).alias("chunk_no"), header
    )
    return headers.unionByName(bodies)


def build_page_index(chunks: DataFrame) -> DataFrame:
    """Index the chunks from ``warc.read_archives``, returning one row per response or revisit record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``url`` and
    ``fault``. Size and digest are computed from the bytes actually read. A revisit inherits them from its response,
    whose page ID is in ``refers_to``. If that response is missing, ``fault`` is set to ``no_response``.
    """
    header_fields = {
        "page_id": PAGE_ID_FIELD,
        "record_type": "WARC-Type",
        "url": "WARC-Target-URI",
        "of": "WARC-Refers-To",
    }
    header_cols = [
        when(col("chunk_no") == 0, header_field(col("data"), f)).alias(name)
        for name, f in header_fields.items()
    ]
    result_cols = [
        when(col("last"), col(name)).alias(name)
        for name in ("payload_bytes", "payload_digest", "fault")
    ]
    metadata = chunks.filter("chunk_no = 0 OR last").select(
        "archive", "record_id", *header_cols, *result_cols
    )
    records = metadata.groupBy("archive", "record_id").agg(
        *(F.max(name).alias(name) for name in metadata.columns[2:])
    )
    records = checkpoint(
        records.withColumn("page_id", col("page_id").try_cast("bigint"))
    )

    responses = records.filter("record_type = 'response'")
    payload_info = F.min(
        struct(
            "fault",
            "payload_bytes",
            "payload_digest",
            col("page_id").alias("refers_to"),
        )
    )
    originals = (
        responses.groupBy(col("record_id").alias("of"))
        .agg(payload_info.alias("stored"))
        .select("of", "stored.*")
    )
    revisits = records.filter("record_type = 'revisit'").select(
        "record_id", *header_fields
    )
    resolved = salted_join(revisits, originals, ["of"], ["record_id"])
    resolved = resolved.withColumn(
        "fault", when(isnull("payload_bytes"), "no_response").otherwise(col("fault"))
    )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "fault",
    ]
    return responses.unionByName(resolved, allowMissingColumns=True).select(*columns)


def _assign_record_ids(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each capture's ``record_id`` and the ``original`` that stores its payload, without shuffling payloads."""
    payload_stats = octet_length("payload").alias("size"), _hex_to_base32(
        sha1("payload")
    ).alias("digest")
    metadata = captures.select("page_id", "url", "capture", "content", *payload_stats)
    row_num = row_number().over(Window.partitionBy("capture").orderBy("size"))
    record_id = when(row_num == 1, col("capture")).otherwise(
        _record_id(concat("capture", row_num.cast("string")))
    )
    # The header digest uses SHA-1, which is vulnerable to collision attacks, so deduplicate on SHA-256.
    dedup_key = when(col("size") >= min_revisit_bytes, col("content")).otherwise(
        col("capture")
    )
    metadata = checkpoint(
        metadata.withColumns({"record_id": record_id, "content": dedup_key})
    )

    original = F.max(struct("page_id", "capture", "url")).alias("original")
    originals = (
        metadata.groupBy("content")
        .agg(original, count("*").alias("captures"))
        .filter("captures > 1")
    )
    return salted_join(metadata, originals, ["content"], ["record_id"])


def _head(captured_at: datetime) -> Column:
    is_revisit = col("original.capture") != col("record_id")
    http_header = format_string(_HTTP_HEADER_TEMPLATE, "size")
    date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(col("url")),
        PAGE_ID_FIELD: col("page_id").cast("string"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.capture")),
        "WARC-Refers-To-Target-URI": when(is_revisit, _target_uri(col("original.url"))),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (
            length(http_header) + when(is_revisit, 0).otherwise(col("size"))
        ).cast("string"),
    }
    lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header).cast(
        "binary"
    )


def _target_uri(url: Column) -> Column:
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return coalesce(url, lit("about:blank"))


def _record_id(key: Column) -> Column:
    """Derive a deterministic version 8 UUID from ``key`` so that task retries produce the same IDs."""
    return regexp_replace(
        sha2(key, 256),
        "^(.{8})(.{4})(.{3})(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-a$4-$5>",
    )


def _hex_to_base32(sha1_hex: Column) -> Column:
    groups = transform(
        split(sha1_hex, r"(?<=\G.{10})(?=.)"),
        lambda group: lpad(conv(group, 16, 32), 8, "0"),
    )
    return translate(
        array_join(groups, ""),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
