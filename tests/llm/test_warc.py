"""Tests for writing WARC archives and reading them back through their index, using synthetic pages."""

import base64
import gzip
import hashlib
import re
from datetime import datetime, timezone
from http.client import parse_headers
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from hazegrid.llm.warc import (
    coalesce_ranges,
    index_archives,
    read_index,
    read_pages,
    read_records,
    write_archive,
)
from hazegrid.llm.warc_format import (
    decode_record,
    encode_record,
    build_http_header,
    scan_records,
)
from tests.building import collect_rows, collect_values
from tests.llm.building import LONG_TEXT, sort_rows, prose, table, with_clashing_columns

pytestmark = pytest.mark.usefixtures("spark")

CAPTURE_TIME = datetime(2026, 1, 8, tzinfo=timezone.utc)
RECORD_LIKE_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def pages(*payloads: str | None):
    return table(
        "pages",
        [
            (page_id, f"https://site.invalid/{page_id}", html)
            for page_id, html in enumerate(payloads)
        ],
    )


def digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def test_identical_payloads_are_deduplicated_and_round_trip(output, both_paths):
    index = write_archive(
        pages(
            RECORD_LIKE_PAYLOAD,
            "other",
            RECORD_LIKE_PAYLOAD,
            None,
            "",
            RECORD_LIKE_PAYLOAD,
        ),
        output,
        CAPTURE_TIME,
    )
    duplicate = digest(RECORD_LIKE_PAYLOAD), RECORD_LIKE_PAYLOAD.encode()
    assert collect_rows(
        read_pages(index, index),
        "page_id",
        "record_type",
        "refers_to",
        "digest",
        "payload",
    ) == [
        (0, "revisit", 5, *duplicate),
        (1, "response", None, digest("other"), b"other"),
        (2, "revisit", 5, *duplicate),
        (3, "revisit", 4, digest(""), b""),
        (4, "response", None, digest(""), b""),
        (5, "response", None, *duplicate),
    ]
    assert collect_values(
        read_pages(index.filter("page_id = 0"), index), "payload"
    ) == [duplicate[1]]
    assert collect_values(read_records(index.filter("page_id = 0")), "payload") == [
        None
    ]


def test_writes_standard_warc_files_and_indexes_each_record(output):
    single_partition_df = pages("same", "same", "ab", "ab").coalesce(1)
    index = write_archive(
        single_partition_df, f"file://{output}", CAPTURE_TIME, min_revisit_bytes=3
    )
    (file,) = Path(output, "records").iterdir()
    data = file.read_bytes()
    assert len(re.findall(rb"WARC/1\.1\r\n", gzip.decompress(data))) == 4
    byte_ranges = collect_rows(index, "page_id", "offset", "length")
    revisit, response, *small_records = (
        decode_record(data[start : start + size])[0] for _, start, size in byte_ranges
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Payload-Digest"] == f"sha1:{digest('same')}"
        and revisit["WARC-Date"] == "2026-01-08T00:00:00Z"
    )
    assert [headers["WARC-Type"] for headers in small_records] == ["response"] * 2


def test_reads_only_selected_records(spark, output):
    write_archive(pages(*map(prose, range(60))), output, CAPTURE_TIME, file_bytes=4000)
    index = read_index(spark, output)
    assert len(set(collect_values(index, "file"))) > 5
    # Simulate corruption by overwriting the unselected records with zeros.
    for file, offset, length in collect_rows(
        index.filter("page_id % 7 > 0"), "file", "offset", "length"
    ):
        with open(file.removeprefix("file:"), "r+b") as stream:
            stream.seek(offset)
            stream.write(bytes(length))
    selected_df = read_records(index.filter("page_id % 7 = 0"), max_read=2000)
    assert collect_rows(selected_df, "page_id", "payload") == [
        (page_id, prose(page_id).encode()) for page_id in range(0, 60, 7)
    ]
    with pytest.raises(PythonException):
        collect_rows(read_records(index))


def test_coalesce_ranges_respects_max_gap_and_max_read():
    ranges = [(0, 10), (12, 20), (23, 30), (30, 60), (60, 65), (65, 200), (200, 201)]
    assert list(coalesce_ranges(ranges, max_gap=2, max_read=40)) == [
        [(0, 10), (12, 20)],
        [(23, 30), (30, 60)],
        [(60, 65)],
        [(65, 200)],
        [(200, 201)],
    ]


def test_decode_record_rejects_multiple_records():
    with pytest.raises(ValueError, match="exactly one"):
        decode_record(encode_record({}, b"a") * 2)


def test_refuses_to_overwrite_existing_archive(output):
    write_archive(pages("a"), output, CAPTURE_TIME)
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(pages("b"), output, CAPTURE_TIME)


def test_handles_edge_case_rows(output):
    rows = [
        (None, None, "x"),
        (1, "", "x"),
        (None, "u", "y"),
        (2, "ü 🌫", LONG_TEXT),
        (2, "ü 🌫", LONG_TEXT),
    ]
    edge_case_df = with_clashing_columns(
        table("pages", [*rows, (3, "a\r\nWARC-Type: b", "z")])
    )
    index = write_archive(edge_case_df, output, CAPTURE_TIME)
    actual = collect_rows(
        read_pages(index, index), "page_id", "url", "payload", "refers_to"
    )
    expected = [
        (page_id, url, html.encode(), 1 if url is None else None)
        for page_id, url, html in rows
    ]
    assert actual == sort_rows([*expected, (3, "a%0D%0AWARC-Type: b", b"z", None)])


def test_empty_input_produces_empty_index(output):
    index = write_archive(pages(), output, CAPTURE_TIME)
    assert collect_rows(index) == collect_rows(read_pages(index, index)) == []


def test_rebuilds_index_from_archive_files(spark, output):
    pages_df = pages(RECORD_LIKE_PAYLOAD, LONG_TEXT, None, RECORD_LIKE_PAYLOAD).union(
        table("pages", [(None, None, "x")])
    )
    index = write_archive(pages_df.coalesce(2), output, CAPTURE_TIME)
    columns = [name for name in index.columns if name != "file"]
    rebuilt = index_archives(spark, output)
    assert rebuilt.dtypes == index.dtypes and collect_rows(
        rebuilt, *columns
    ) == collect_rows(index, *columns)
    assert collect_rows(read_pages(rebuilt, rebuilt)) == collect_rows(
        read_pages(index, index)
    )


def test_indexes_and_reads_crawl_with_mixed_record_types(spark, tmp_path):
    assert index_archives(spark, str(tmp_path)).isEmpty()
    digest_header = {"WARC-Payload-Digest": f"sha1:{digest('page')}"}
    records = [
        encode_record({"WARC-Type": "warcinfo"}, b"software: made up"),
        encode_record(
            {"WARC-Type": "request"} | digest_header, b"POST / HTTP/1.1\r\n\r\npage"
        ),
        encode_record({"WARC-Type": "response"}, build_http_header(4) + b"page"),
        encode_record({"WARC-Type": "revisit"} | digest_header, build_http_header(4)),
    ]
    (tmp_path / "a crawl.warc.gz").write_bytes(b"".join(records))
    index = index_archives(spark, str(tmp_path))
    assert [length for _, length in collect_rows(index, "offset", "length")] == list(
        map(len, records)
    )
    assert dict(collect_rows(read_pages(index, index), "record_type", "payload")) == {
        "warcinfo": None,
        "request": None,
        "response": b"page",
        "revisit": b"page",
    }
    # This file is deliberately truncated.
    (tmp_path / "cut.warc.gz").write_bytes(records[0] + records[1][:-3])
    with pytest.raises(
        Exception,
        match=f"cut.warc.gz from byte {len(records[0])} on: The file ends inside",
    ):
        index_archives(spark, str(tmp_path))


def test_scan_records_handles_chunk_boundaries_and_rejects_whole_file_compression():
    record = encode_record({"WARC-Type": "resource"}, b"block")
    data = record * 3
    for chunk_size in (1, 7, len(record), len(data)):
        scanned = scan_records(
            (
                data[start : start + chunk_size]
                for start in range(0, len(data), chunk_size)
            ),
            1000,
        )
        assert [(length, block) for length, _, block in scanned] == [
            (len(record), b"block")
        ] * 3
    for limit, message in (
        (1000, "exactly one WARC record"),
        (200, "compressed as a whole"),
    ):
        with pytest.raises(ValueError, match=message):
            list(scan_records([gzip.compress(gzip.decompress(data))], limit))


def test_all_pages_are_readable_with_standard_library(output):
    payloads = [RECORD_LIKE_PAYLOAD, prose(1), RECORD_LIKE_PAYLOAD, "", LONG_TEXT]
    index = write_archive(pages(*payloads), output, CAPTURE_TIME)
    actual = {}
    assert all(file.startswith("file:/") for file in collect_values(index, "file"))
    for file in Path(output, "records").glob("*.warc.gz"):
        with gzip.open(file) as stream:
            while stream.readline() == b"WARC/1.1\r\n":
                headers = parse_headers(stream)
                block = stream.read(int(headers["Content-Length"]))
                assert stream.read(4) == b"\r\n\r\n"
                record = (
                    headers["WARC-Type"],
                    headers["WARC-Payload-Digest"],
                    block.partition(b"\r\n\r\n")[2].decode(),
                )
                actual[int(headers["WARC-Target-URI"].rpartition("/")[2])] = record
    expected = [("response", f"sha1:{digest(html)}", html) for html in payloads]
    assert actual == dict(enumerate([("revisit", expected[0][1], ""), *expected[1:]]))


def test_header_names_are_case_insensitive(spark, tmp_path):
    block = build_http_header(2) + b"hi"
    header = b"WARC/1.0\r\nwarc-type: response\r\nWARC-TARGET-URI: https://site.invalid/\r\ncontent-length: %d\r\n\r\n"
    (tmp_path / "other.warc.gz").write_bytes(
        gzip.compress(header % len(block) + block + b"\r\n\r\n")
    )
    index = index_archives(spark, str(tmp_path))
    assert collect_rows(read_pages(index, index), "url", "payload") == [
        ("https://site.invalid/", b"hi")
    ]
