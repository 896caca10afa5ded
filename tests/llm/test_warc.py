"""Tests for lossless WARC round trips and corrupt record reporting. All pages and corruption are synthetic."""

import gzip
import random
import zlib
from datetime import UTC, datetime

import pytest

from growthsieve.llm import warc, warc_format
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

RECORD_TIMESTAMP = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)


def segments(name, payload=b"0123456789" * 20):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "WARC-Date": "2025-01-02T03:04:05Z",
        "WARC-Target-URI": "http://example.com/",
        "Content-Type": "application/http",
    }
    return list(
        warc_format.format_records(
            headers, warc_format.format_http_response(payload, 33), segment_bytes=90
        )
    )


@pytest.mark.parametrize("salted", [False, True])
def test_segmented_pages_round_trip_across_multiple_files(
    spark, tmp_path, monkeypatch, salted
):
    if salted:
        monkeypatch.setattr(warc, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(warc, "_PAGES_PER_SLICE", 1)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n0\r\n\r\n" * 9
    long_html = generate_text(1, 900)
    at_threshold_html = "é" * 50
    below_threshold_html = "x" * 99
    responses = [
        *enumerate([*EDGE_CASE_TEXTS, warc_like_html]),
        (20, long_html),
        (20, long_html),
        (21, at_threshold_html),
        (22, below_threshold_html),
        (23, below_threshold_html),
    ]
    responses += [(None, generate_text(2, 50))] * 2
    revisits = [
        (30, long_html, 20),
        (None, long_html, 20),
        (31, at_threshold_html, 21),
        (31, at_threshold_html, 21),
    ]
    url = "http://example.com/ü\r\nX: y"
    rows = [
        (page_id, url if page_id else None, html)
        for page_id, html, *_ in responses + revisits
    ]
    pages_df = documents(spark, rows, "page_id long, url string, html string")
    warc.write_archives(
        pages_df,
        str(tmp_path / "w"),
        RECORD_TIMESTAMP,
        segment_bytes=700,
        chunk_bytes=101,
        file_bytes=20_000,
    )
    assert len(list(tmp_path.glob("w/part-*.warc.gz"))) > 4

    captures_df = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "w")), ["page_id", "payload"]
    )
    assert not any(file.endswith(".warc.gz") for file in captures_df.inputFiles())
    assert_rows(
        captures_df.selectExpr(
            "page_id",
            "record_type",
            "payload",
            "original.payload AS full",
            "original.page_id AS first",
        ),
        [
            (page_id, "response", (html or "").encode(), None, None)
            for page_id, html in responses
        ]
        + [
            (page_id, "revisit", None, html.encode(), original_id)
            for page_id, html, original_id in revisits
        ],
    )
    expected_urls = ["about:blank", "http://example.com/%C3%BC%0D%0AX:%20y"]
    assert_rows(
        captures_df.select("url", "captured_at", "problem").distinct(),
        [(url, RECORD_TIMESTAMP, None) for url in expected_urls],
    )


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "http://example.com/", "a" * 250)], "page_id long, url string, html string"
    )
    warc.write_archives(
        pages_df, str(tmp_path / "w"), RECORD_TIMESTAMP, segment_bytes=200
    )
    remaining = b"".join(
        file.read_bytes() for file in tmp_path.glob("w/part-*.warc.gz")
    )
    members = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    first, last = members
    assert b"WARC-Segment-Number: 1\r\n" in first and b"\r\n\r\nfa\r\naaa" in first
    assert (
        b"WARC-Type: continuation\r\n" in last
        and b"WARC-Segment-Total-Length: 348\r\n" in last
    )


def test_out_of_order_segments_are_reassembled_and_errors_are_reported(spark, tmp_path):
    missing_middle, missing_first, missing_last, wrong_length, conflicting = map(
        segments, ["gap", "headless", "endless", "short", "forked"]
    )
    records = [
        *segments("whole"),
        *segments("whole")[1:3],
        *missing_middle[:1],
        *missing_middle[2:],
        *missing_first[1:],
        *missing_last[:-1],
        *(
            record.replace(b"Total-Length: 3", b"Total-Length: 4")
            for record in wrong_length
        ),
        *conflicting,
        conflicting[1].replace(b"0123456789", b"abcdefghij"),
        *(
            record.replace(b"\r\n21\r\n", b"\r\n20\r\n")
            for record in segments("chunks")
        ),
        warc_format.format_record(
            {"WARC-Type": "warcinfo", "WARC-Record-ID": "info"}, b"software: test"
        ),
    ]
    random.Random(1).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    assert_rows(
        warc.read_archives(spark, str(tmp_path)).select(
            "record_id", "status", "payload", "problem"
        ),
        [
            ("whole", 200, b"0123456789" * 20, None),
            ("info", None, b"software: test", None),
            *(
                (record_id, None, None, "missing_segments")
                for record_id in ("gap", "headless", "endless")
            ),
            ("short", None, None, "wrong_total_length"),
            ("forked", None, None, "conflicting_segments"),
            ("chunks", None, None, "bad_chunks"),
        ],
    )


def test_parser_recovers_after_corrupt_records():
    valid_record = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    )
    archive = (
        b"junk\nmore\n"
        + valid_record
        + valid_record.replace(b": 2", b": x")
        + valid_record.replace(b": 2", b": 1")
        + valid_record
        + valid_record[:-5]
    )
    parsed = list(warc_format.parse_records(archive))
    assert [error for *_, error in parsed] == [
        "stray_bytes",
        None,
        "bad_length",
        "bad_length",
        None,
        "truncated",
    ]
    assert parsed[1] == ({"warc-type": "resource", "content-length": "2"}, b"ok", None)
    truncated_gzip = gzip.compress(valid_record) + gzip.compress(valid_record)[:12]
    assert [error for *_, error in warc_format.parse_records(truncated_gzip)] == [
        None,
        "bad_gzip",
    ]


def test_parses_chunk_extensions_trailers_and_unchunked_bodies():
    http_header = (
        b"HTTP/1.1 404 Not Found\r\ntransfer-encoding: Chunked\r\nServer: x\r\n\r\n"
    )
    assert warc_format.parse_http_response(
        http_header + b"A;x=y\r\n0123\r\n6789\r\n1\r\n!\r\n0\r\nA: b\r\n\r\n"
    ) == (404, b"0123\r\n6789!")
    assert warc_format.parse_http_response(b"HTTP/1.0 200 OK\r\n\r\n1\r\nplain") == (
        200,
        b"1\r\nplain",
    )
    for block, error in (
        (http_header + b"5\r\nab", "bad_chunks"),
        (b"hello", "bad_http_header"),
    ):
        with pytest.raises(ValueError, match=error):
            warc_format.parse_http_response(block)
