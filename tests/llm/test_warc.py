"""Tests for WARC round trips and corruption reporting. All pages and corrupt records are synthetic."""

import gzip
import zlib
from collections import Counter

import pytest

from comptoir.llm.warc import (
    ArchiveLayout,
    _to_gzip_line,
    read_archives,
    resolve_revisits,
    write_archives,
)
from comptoir.llm.warc_records import (
    MalformedRecordError,
    decode_chunks,
    format_record,
    format_response,
)
from tests.llm.corpora import edge_case_rows, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n"


def segment(origin_id, number, block, total_length=None):
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        "Content-Type": "application/http; msgtype=response",
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": f"{origin_id}{number}",
        "WARC-Segment-Origin-ID": origin_id,
    }
    segment_headers = {
        "WARC-Segment-Number": number,
        "WARC-Segment-Total-Length": total_length,
    }
    return format_record(
        (response_headers if number == 1 else continuation_headers) | segment_headers,
        block,
    )


def test_round_trip_reassembles_pages_segmented_across_archives(spark, tmp_path):
    texts = [
        *edge_case_rows(),
        (1, WARC_LIKE_PAYLOAD * 40),
        (2, "x" * 999),
        (3, "x" * 999),
    ]
    texts += [(page_id, "é" * 500) for page_id in (4, 6, 5, None, 6)]
    pages = [
        (page_id, f"http://example.org/ü {page_id}\r\nA: b" if page_id else None, html)
        for page_id, html in texts
    ]
    archive_dir = tmp_path / "crawl"
    layout = ArchiveLayout(segment_bytes=700, records_per_archive=100, chunk_bytes=123)
    write_archives(
        with_conflicting_columns(
            spark.createDataFrame(pages, PAGE_SCHEMA), "kept", "payload"
        ),
        str(archive_dir),
        layout,
    )
    records = resolve_revisits(
        read_archives(spark, str(archive_dir)), ["payload", "warc_fields"]
    ).collect()

    def get_page_id(record):
        return (
            int(record.warc_fields["warc-page-id"])
            if "warc-page-id" in record.warc_fields
            else None
        )

    actual = Counter(
        (get_page_id(record), bytes((record.original or record).payload).decode())
        for record in records
    )
    assert actual == Counter((page_id, html or "") for page_id, html in texts)
    revisits = Counter(
        (get_page_id(row), get_page_id(row.original))
        for row in records
        if row.record_type == "revisit"
    )
    assert revisits == Counter([(4, 6), (5, 6), (None, 6), (6, 6)])
    assert len({record.record_id for record in records}) == len(pages)
    assert max(record.n_segments for record in records) > layout.records_per_archive
    assert {"about:blank", "http://example.org/%C3%BC%201%0D%0AA:%20b"} <= {
        record.target_uri for record in records
    }

    for archive in archive_dir.glob("*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            assert (
                decompressor.decompress(remaining).startswith(b"WARC/1.1\r\n")
                and decompressor.eof
            )
            remaining = decompressor.unused_data


def test_segments_are_ordered_and_validated(spark, tmp_path):
    block = format_response(b"0123456789" * 20, 64)
    part1 = block[:100]
    part2 = block[100:200]
    part3 = block[200:]
    records = [
        *(segment("<shuffled>", 3, part3, len(block)), segment("<shuffled>", 1, part1)),
        *[segment("<shuffled>", 2, part2)] * 2,
        *(segment("<gap>", 1, part1), segment("<gap>", 3, part3, len(block))),
        *(segment("<orphan>", 2, part2, len(block)), segment("<unfinished>", 1, part1)),
        *(segment("<short>", 1, part1), segment("<short>", 2, part2, len(block))),
        *(
            segment("<framing>", 1, part1),
            segment("<framing>", 2, part3, len(part1 + part3)),
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    assert {
        row.record_id: row.problem or row.payload
        for row in read_archives(spark, str(tmp_path)).collect()
    } == {
        "<shuffled>": b"0123456789" * 20,
        "<gap>": "segments are missing or at odds",
        "<orphan>": "segments are missing or at odds",
        "<unfinished>": "the last segment is missing",
        "<short>": "the segments do not add up to their total length",
        "<framing>": "a chunk does not end where its size says",
    }


def test_colliding_record_ids_report_one_error_with_bounded_group_size(spark, tmp_path):
    for archive in range(3):
        blocks = (
            format_response(b"page %6d" % (1_000 * archive + page), 64)
            for page in range(1_000)
        )
        conflicting_records = (
            segment("<id>", 1, block[:50]) + segment("<id>", 2, block[50:], len(block))
            for block in blocks
        )
        (tmp_path / f"{archive}.warc").write_bytes(b"".join(conflicting_records))
    [record] = read_archives(spark, str(tmp_path)).collect()
    assert (record.problem, record.payload, record.n_segments) == (
        "segments are missing or at odds",
        None,
        2,
    )


def test_corrupt_archive_returns_records_before_corruption(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n  line\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    (tmp_path / "cut.warc").write_bytes(record + record[:-5])
    (tmp_path / "noise.warc").write_bytes(record + b"noise")
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(record) + gzip.compress(record)[:20]
    )
    rows = read_archives(spark, str(tmp_path)).collect()
    assert [
        (row.payload, row.warc_fields["note"]) for row in rows if not row.problem
    ] == [(b"ok", "folded line")] * 3
    assert (
        len({row.archive for row in rows if row.problem and row.payload is None}) == 3
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "crawl"))
    assert read_archives(spark, str(tmp_path / "crawl")).collect() == []


def test_chunk_extensions_and_trailers_are_dropped():
    body = b"2;name=value\r\n\r\n\r\nA \r\n0123456789\r\n0\r\nExpires: never\r\n\r\n"
    assert decode_chunks(body) == b"\r\n0123456789"


@pytest.mark.parametrize(
    "body", [b"2\r\nab\r\n", b"-2\r\nab\r\n0\r\n", b"x\r\n", b"5\r\nab\r\n0\r\n\r\n"]
)
def test_malformed_chunked_encoding_is_rejected(body):
    with pytest.raises(MalformedRecordError):
        decode_chunks(body)


def test_line_separator_completes_gzip_member_for_any_record_size():
    for record in (b"small", bytes(1 << 24)):
        assert gzip.decompress(_to_gzip_line(record, 1) + b"\0") == record
