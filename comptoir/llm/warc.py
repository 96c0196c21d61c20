"""Write pages to web archives (WARC 1.1) and read them back, reassembling segmented records."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from comptoir.llm.corpus import text_or_empty
from comptoir.llm.exact_duplicates import mark_exact_duplicates
from comptoir.llm.warc_records import (
    MalformedRecordError,
    format_record,
    format_response,
    parse_records,
    parse_response,
    parse_long,
)
from comptoir.operators.joins import lookup_join
from comptoir.session import map_concurrently
from comptoir.storage.paths import StoragePath

PAGE_ID_FIELD = "WARC-Page-ID"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]~"
_BATCH_BYTES, _HEADER_BYTES = 4 << 20, 1 << 10
_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "refers_to_id": pa.string(),
        "warc_fields": _HEADERS_TYPE,
        "http_fields": _HEADERS_TYPE,
        "payload": pa.binary(),
        "n_segments": pa.int32(),
        "problem": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "origin_id": pa.string(),
        "number": pa.int64(),
        "total_length": pa.int64(),
        "warc_fields": _HEADERS_TYPE,
        "block": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size and compression settings for writing archives.

    A response larger than ``segment_bytes`` is split into continuation records, which may span archives.
    ``records_per_archive * segment_bytes`` bounds the archive size, as readers load each archive into memory.
    """

    segment_bytes: int = 16 << 10
    records_per_archive: int = 16_000
    chunk_bytes: int = 4 << 10
    min_revisit_bytes: int = 1_000
    gzip_level: int = 1


def write_archives(
    pages: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    fetched_at: datetime | None = None,
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` as a gzipped record to ``output_dir``, which must not exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes the response and
    the rest become revisit records. Null ids rank lowest, and ties produce a single response. Null html is written as
    empty, a null url as ``about:blank``, and invalid URL characters are percent-encoded. Other columns are ignored.
    """
    spark = pages.sparkSession
    url = F.coalesce("url", F.lit("about:blank"))
    normalized_pages = pages.select(
        "page_id", url.alias("url"), text_or_empty("html").alias("html")
    )
    payload = F.col("html").cast("binary")
    should_deduplicate = (F.col("group_size") > 1) & (
        F.length(payload) >= layout.min_revisit_bytes
    )
    records = mark_exact_duplicates(
        normalized_pages, id_column="page_id", text_column="html"
    ).select(
        "page_id",
        F.col("url").cast("binary"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
        F.when(should_deduplicate, F.sha2(payload, 256)).alias("group"),
        (should_deduplicate & ~F.col("kept")).alias("is_revisit"),
        F.monotonically_increasing_id().alias("serial"),
    )
    crawl_id = uuid.uuid4()
    warc_date = (
        f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def serialize_page(page: dict) -> Iterator[dict]:
        return (
            {"line": _to_gzip_line(record, layout.gzip_level)}
            for record in _format_page_records(page, crawl_id, warc_date, layout)
        )

    lines = _flat_map(
        records, serialize_page, pa.schema({"line": pa.binary()}), "line"
    ).select(F.col("line").cast("string"))
    lines.write.option("maxRecordsPerFile", layout.records_per_archive).text(
        output_dir, compression="none", lineSep="\0"
    )
    output_path = StoragePath(spark, output_dir)
    part_names = [
        name.removesuffix(".txt")
        for name in output_path.names()
        if name.endswith(".txt")
    ]
    map_concurrently(
        spark,
        lambda part: (output_path / f"{part}.txt").move_to(
            output_path / f"{part}.warc.gz"
        ),
        part_names,
    )


def _format_page_records(
    page: dict, crawl_id: uuid.UUID, warc_date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    def make_record_id(key: str) -> str:
        return f"<urn:uuid:{uuid.uuid5(crawl_id, key)}>"

    # Derive a revisited response's id from its payload hash, so revisit records can reference it without a join.
    page_key = f"{page['page_id']}/{page['digest']}/{page['serial']}"
    common_headers = {
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"], _URL_PUNCTUATION),
    }
    page_headers = {
        **common_headers,
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
    }
    if page["is_revisit"]:
        headers = {
            "WARC-Type": "revisit",
            "WARC-Record-ID": make_record_id(page_key),
            **page_headers,
        }
        revisit_headers = {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(page["group"]),
        }
        yield format_record(headers | revisit_headers, b"")
        return

    origin_id = make_record_id(page["group"] or page_key)
    block = format_response(page["payload"], layout.chunk_bytes)
    segment_offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, start in enumerate(segment_offsets, 1):
        if segment_number == 1:
            headers = {
                "WARC-Type": "response",
                "WARC-Record-ID": origin_id,
                **page_headers,
            }
            headers["Content-Type"] = "application/http;msgtype=response"
        else:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": make_record_id(f"{page_key}/{segment_number}"),
                **common_headers,
            }
            headers["WARC-Segment-Origin-ID"] = origin_id
            headers["WARC-Segment-Total-Length"] = (
                len(block) if segment_number == len(segment_offsets) else None
            )
        headers["WARC-Segment-Number"] = (
            segment_number if len(segment_offsets) > 1 else None
        )
        yield format_record(headers, block[start : start + layout.segment_bytes])


def _to_gzip_line(record: bytes, level: int) -> bytes:
    """Compress a record to a gzip member and drop the last byte, which Spark's text writer restores as the line separator.

    That is the most significant byte of the record length, so it is zero below 16 MB; otherwise an empty member is appended.
    Using Spark's writer supports every file system and keeps the output of failed tasks from being committed.
    """
    member = zlib.compress(record, level, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped ``*.warc*`` files at ``path``, returning one row per logical record.

    Segments are grouped by origin id across all files, deduplicated, sorted and validated against the total
    length. Only segmented records are shuffled. ``payload`` holds the body of an HTTP message with chunked
    transfer encoding removed, or the raw block of any other record.

    Malformed records are returned with a ``problem`` and a null payload rather than dropped. If an archive is
    corrupt partway through, the preceding records are returned, plus one such error row for the remainder.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc*")
        .load(path)
        .select("path", "content")
    )
    reassembled = _reassemble_segments(
        _flat_map(files, _parse_segments, _SEGMENT_SCHEMA, "block")
    )
    unsegmented = _flat_map(
        files, _parse_unsegmented_records, _RECORD_SCHEMA, "payload"
    )
    return unsegmented.union(
        _flat_map(reassembled, _parse_reassembled_record, _RECORD_SCHEMA, "payload")
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return the first segment's headers, the ordered ``blocks`` and any validation error for each origin id."""
    is_first = F.col("number") == 1
    grouped = (
        _deduplicate_segments(segments)
        .groupBy("origin_id")
        .agg(
            F.coalesce(
                F.min(F.when(is_first, F.col("archive"))), F.min("archive")
            ).alias("archive"),
            F.first(F.when(is_first, F.col("warc_fields")), ignorenulls=True).alias(
                "warc_fields"
            ),
            F.array_sort(F.collect_list(F.struct("number", "block"))).alias("parts"),
            F.max("total_length").alias("total_length"),
            F.max("is_disputed").alias("is_disputed"),
        )
    )
    actual_length = F.aggregate(
        "parts.block", F.lit(0).cast("long"), lambda acc, block: acc + F.length(block)
    )
    expected_numbers = F.sequence(F.lit(1), F.size("parts").cast("long"))
    error_message = (
        F.when(
            F.col("is_disputed") | (F.col("parts.number") != expected_numbers),
            "segments are missing or at odds",
        )
        .when(F.col("total_length").isNull(), "the last segment is missing")
        .when(
            F.col("total_length") != actual_length,
            "the segments do not add up to their total length",
        )
    )
    blocks = F.col("parts.block").alias("blocks")
    return grouped.select(
        "origin_id", "archive", "warc_fields", blocks, error_message.alias("problem")
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep one segment per origin id and segment number, setting ``is_disputed`` if duplicates have conflicting blocks.

    Duplicates are aggregated map-side before the shuffle, so no group grows larger than a single record
    even if a faulty writer reuses one id for many records.
    """
    checksum = F.xxhash64("block")
    return segments.groupBy("origin_id", "number").agg(
        F.min("archive").alias("archive"),
        F.first(F.when(F.col("number") == 1, F.col("warc_fields"))).alias(
            "warc_fields"
        ),
        F.first("block").alias("block"),
        F.max("total_length").alias("total_length"),
        (F.min(checksum) < F.max(checksum)).alias("is_disputed"),
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with the given ``columns`` of the record that each revisit refers to.

    It is null for other record types and when the referenced record is missing. ``records`` is scanned several times.
    """
    original = F.struct(*columns).alias("original")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("original")
    non_revisits = records.where(~is_revisit)
    lookup = non_revisits.select(F.col("record_id").alias("refers_to_id"), original)
    referenced = lookup.join(
        revisits.select("refers_to_id").distinct(), "refers_to_id", "left_semi"
    )
    resolved = lookup_join(
        revisits, "refers_to_id", referenced.dropDuplicates(["refers_to_id"])
    )
    return non_revisits.drop("original").unionByName(resolved, allowMissingColumns=True)


def _parse_unsegmented_records(file: dict) -> Iterator[dict]:
    try:
        for headers, block in parse_records(file["content"]):
            if _get_origin_id(headers) is None:
                yield _build_record(file["path"], headers, [block], None)
    except MalformedRecordError as error:
        yield _build_record(file["path"], {}, [], str(error))


def _parse_segments(file: dict) -> Iterator[dict]:
    """Yield segments up to the first parse error, which ``_parse_unsegmented_records`` reports."""
    with suppress(MalformedRecordError):
        for headers, block in parse_records(file["content"]):
            if (origin_id := _get_origin_id(headers)) is not None:
                segment_number, total_length = (
                    parse_long(headers.get(f"warc-segment-{suffix}"))
                    for suffix in ("number", "total-length")
                )
                yield dict(
                    zip(
                        _SEGMENT_SCHEMA.names,
                        (
                            file["path"],
                            origin_id,
                            segment_number or 0,
                            total_length,
                            headers,
                            block,
                        ),
                    )
                )


def _parse_reassembled_record(row: dict) -> Iterator[dict]:
    headers = dict(row["warc_fields"] or {"warc-record-id": row["origin_id"]})
    yield _build_record(row["archive"], headers, row["blocks"], row["problem"])


def _get_origin_id(headers: dict[str, str]) -> str | None:
    """Return the id of the logical record a segment belongs to, or None for an unsegmented record."""
    record_id = (
        headers.get("warc-record-id") if "warc-segment-number" in headers else None
    )
    return headers.get("warc-segment-origin-id", record_id)


def _build_record(
    archive_path: str,
    headers: dict[str, str],
    blocks: list[bytes],
    error_message: str | None,
) -> dict:
    http_headers, payload = None, b"".join(blocks)
    if not error_message and headers.get("content-type", "").lower().startswith(
        "application/http"
    ):
        try:
            http_headers, payload = parse_response(payload)
        except MalformedRecordError as error:
            error_message = str(error)
    header_values = (
        headers.get(f"warc-{name}")
        for name in ("record-id", "type", "target-uri", "refers-to")
    )
    values = (
        archive_path,
        *header_values,
        headers,
        http_headers,
        None if error_message else payload,
        len(blocks),
        error_message,
    )
    return dict(zip(_RECORD_SCHEMA.names, values))


def _flat_map(
    df: DataFrame,
    func: Callable[[dict], Iterator[dict]],
    schema: pa.Schema,
    payload_column: str,
) -> DataFrame:
    """Flat-map ``func`` over the rows of ``df``, limiting output batches by the byte size of ``payload_column``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            slice_rows = max(len(batch) * _BATCH_BYTES // max(batch.nbytes, 1), 1)
            input_rows = (
                row
                for start in range(0, len(batch), slice_rows)
                for row in batch[start : start + slice_rows].to_pylist()
            )
            for row in chain.from_iterable(map(func, input_rows)):
                buffer.append(row)
                buffered_bytes += len(row[payload_column] or b"") + _HEADER_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(process_batches, from_arrow_schema(schema))
