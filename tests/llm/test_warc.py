"""WARC read and write tests. The archives are synthetic, and some are deliberately corrupt."""

import gzip
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmill.llm.warc import (
    WarcLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from starmill.llm.warc_records import (
    MalformedRecordError,
    parse_http_message,
    build_http_response,
    read_records,
)
from starmill.session import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df
from tests.support import at, collect_multiset, write_file, collect_tuples, values

CHUNKED_HEADERS = b"HTTP/1.1 404 Gone\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_BODY = b"3;note=x\r\nabc\r\nA\r\n0123456789\r\n0\r\nTrailer: y\r\n\r\n"


def make_warc_record(block: bytes, **fields: object) -> bytes:
    headers = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    headers += f"content-type: application/http;\r\n msgtype=response\r\nContent-Length: {len(block)}"
    return f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"


def segments(record_id: str, extra_length: int = 0) -> list[bytes]:
    """Split a response into twelve segments, so lexicographic and numeric order differ."""
    message = CHUNKED_HEADERS + CHUNKED_BODY
    blocks = [message[7 * n : 7 * n + 7] for n in range(11)] + [message[77:]]
    continuation = {"Type": "continuation", "Segment_Origin_ID": record_id}
    length_field = {"Segment_Total_Length": len(message) + extra_length}
    fields = [
        {"Type": "response", "Record_ID": record_id},
        *[continuation] * 10,
        continuation | length_field,
    ]
    return [
        make_warc_record(blocks[n], Segment_Number=n + 1, **fields[n])
        for n in range(12)
    ]


def test_pages_round_trip_when_segmented_across_files(spark, bucket):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n"
    htmls = [
        *EDGE_CASE_TEXTS,
        warc_like_html,
        *["é" * 500] * 30,
        *["x" * 999] * 2,
        "long 😀" * 30_000,
    ]
    rows = [
        (n, f"http://example.test/{n} é\r\nX: y", html) for n, html in enumerate(htmls)
    ]
    rows += [rows[3], (None, None, "no id"), (99, None, "no url")]
    pages_df = make_df(spark, rows, "page_id long, url string, html string")
    layout = WarcLayout(file_bytes=3000, segment_bytes=701, chunk_bytes=97)
    files_df = write_archives(pages_df, str(bucket), at("2025-07-01"), layout=layout)
    assert collect_multiset(files_df) == collect_multiset(
        (file.name, file.stat().st_size) for file in bucket.iterdir()
    )
    assert files_df.count() > 20

    records_df = materialize(
        read_archives(spark, str(bucket)).filter("record_type <> 'warcinfo'")
    )
    resolved_df = resolve_revisits(records_df, "payload")
    resolved_df = resolved_df.withColumn(
        "page_id", F.col("fields")["page-id"].cast("int")
    )
    expected = [
        (n, "revisit" if 9 <= n < 38 else "response", (html or "").encode(), None)
        for n, html in [*enumerate(htmls), (99, "no url")]
    ]
    assert collect_multiset(
        resolved_df, "page_id", "record_type", "payload", "error"
    ) == collect_multiset(expected)
    assert {"about:blank", "http://example.test/0%20%C3%A9%0D%0AX:%20y"} < {
        *values(resolved_df, "url")
    }


def test_reassembles_and_validates_external_segments_and_reports_corruption(
    spark, bucket
):
    valid_segments = segments("good")
    write_file(
        bucket,
        "a.warc",
        b"".join(valid_segments[:5:-1] + segments("gap")[::11] + segments("long", 1)),
    )
    write_file(
        bucket,
        "in/b.warc.gz",
        b"".join(map(gzip.compress, valid_segments[:8] + segments("cut")[:-1])),
    )
    incomplete_record = make_warc_record(
        CHUNKED_HEADERS + CHUNKED_BODY[:12], Record_ID="unfinished"
    )
    write_file(
        bucket,
        "c.warc",
        incomplete_record + make_warc_record(b"x" * 50, Record_ID="torn")[:-20],
    )
    write_file(bucket, "d.warc.gz", b"not gzip")
    write_file(bucket, "notes.txt", b"not an archive")

    records_df = read_archives(spark, str(bucket))
    actual = collect_tuples(records_df, "record_id", "http_status", "payload", "error")
    assert collect_multiset(
        (*row[:3], row[3] and row[3][:20]) for row in actual
    ) == collect_multiset(
        [
            ("good", 404, b"abc0123456789", None),
            ("gap", None, None, "segments are missing"),
            ("cut", None, None, "segments are missing"),
            ("long", None, None, "segments do not add "),
            ("unfinished", None, None, "broken chunked trans"),
            (None, None, None, "damaged file: the fi"),
            (None, None, None, "damaged file: Not a "),
        ]
    )


def test_deduplicates_heavily_repeated_segments(spark, bucket):
    for name in "abc":
        write_file(bucket, f"{name}.warc", b"".join(segments("often")) * 1000)
    records_df = read_archives(spark, str(bucket))
    assert collect_tuples(records_df, "segments", "payload", "error") == [
        (12, b"abc0123456789", None)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(payload=st.binary(max_size=300), chunk_bytes=st.integers(1, 40))
def test_chunked_encoding_round_trips_arbitrary_bytes(payload, chunk_bytes):
    assert parse_http_message(
        build_http_response(payload, "text/plain", chunk_bytes)
    ) == (200, payload)


def test_non_chunked_body_is_returned_unchanged():
    assert parse_http_message(b"HTTP/1.0 200 OK\n\n" + CHUNKED_BODY) == (
        200,
        CHUNKED_BODY,
    )


@pytest.mark.parametrize(
    "content", [b"junk\r\n", b"WARC/1.1\r\nContent-Length: -1\r\n\r\n"]
)
def test_rejects_malformed_records(content):
    with pytest.raises(MalformedRecordError):
        list(read_records(io.BytesIO(content)))
