"""Tests for ARC and WARC handling. The archives are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import io
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from morrowatt.llm.archive_records import read_arc, read_warc, build_warc_record
from morrowatt.llm.archives import (
    convert_arc_files,
    list_arc_records,
    read_warc_files,
    join_original_records,
)
from tests.llm.support import collect_sorted_tuples

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
LARGE_PAYLOAD = b"\xff\r\n\r\nWARC/1.1\nhttp://fake.test/ 1.1.1.1 19990101000000 text/html 5\n".ljust(
    1000
)


def make_arc_record(
    url, block, version=1, date="19961104142103", content_type="text/html"
):
    v2_fields = " 200 - - 0 old.arc" * (version == 2)
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_header(version):
    return make_arc_record(
        "filedesc://old.arc", b"%d 0 Test\nURL and so on\n" % version, version
    )


def parse_arc_records(*raw_records):
    return list(read_arc(io.BytesIO(b"".join(raw_records))))


def test_each_version_block_sets_the_header_format():
    records = parse_arc_records(
        make_arc_header(2),
        make_arc_record("http://a.test/two words/é", HTTP_HEADER + LARGE_PAYLOAD, 2),
        make_arc_header(1),
        make_arc_record("dns:a.test", b"", date="199611041421"),
        make_arc_record("ftp://a.test/file", b"HTTP/ no\n\nhead"),
    )
    assert [
        (r.warc_type, r.url, r.date) for r in records if r.warc_type != "warcinfo"
    ] == [
        ("response", "http://a.test/two%20words/%C3%A9", "1996-11-04T14:21:03Z"),
        ("response", "dns:a.test", "1996-11-04T14:21:00Z"),
        ("resource", "ftp://a.test/file", "1996-11-04T14:21:03Z"),
    ]
    assert (records[1].offset, records[1].block) == (
        len(make_arc_header(2)),
        HTTP_HEADER + LARGE_PAYLOAD,
    )


def test_corrupt_records_are_reported_once_and_skipped():
    valid_record = make_arc_record("http://a.test/", HTTP_HEADER)
    bad_date_record = make_arc_record(
        "http://b.test/", b"one\ntwo", date="19961399000000"
    )
    records = parse_arc_records(
        valid_record,
        bad_date_record,
        valid_record,
        make_arc_record("http://c.test/", LARGE_PAYLOAD)[:200],
    )
    assert [bool(record) for record in records] == [True, False, True, False]
    truncated_gzip = (
        gzip.compress(valid_record)
        + gzip.compress(make_arc_record("http://c.test/", LARGE_PAYLOAD))[:-20]
    )
    assert [
        bool(r) for r in read_arc(gzip.GzipFile(fileobj=io.BytesIO(truncated_gzip)))
    ] == [True, False]


def test_warc_record_has_expected_headers_and_digests():
    (record,) = parse_arc_records(
        make_arc_record("http://a.test/", HTTP_HEADER + b"hi")
    )
    warc_bytes = build_warc_record(record, "x.arc")
    payload_digest, block_digest = (
        base64.b32encode(sha1(b).digest()).decode()
        for b in (b"hi", HTTP_HEADER + b"hi")
    )
    assert warc_bytes.decode().split("\r\n")[:11] == [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: {record.record_id('x.arc')}",
        "WARC-Date: 1996-11-04T14:21:03Z",
        "WARC-Target-URI: http://a.test/",
        f"WARC-Payload-Digest: sha1:{payload_digest}",
        "WARC-IP-Address: 192.0.2.1",
        f"WARC-Block-Digest: sha1:{block_digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(HTTP_HEADER) + 2}",
        "",
    ]
    assert record.record_id("x.arc") != record.record_id("y.arc")
    with pytest.raises(ValueError, match="another digest"):
        list(read_warc(io.BytesIO(warc_bytes.replace(b"\r\nhi", b"\r\nho"))))


def test_conversion_writes_revisit_records_for_cross_file_duplicates(spark, tmp_path):
    source_dir = tmp_path / "old crawl"
    target_dir = str(tmp_path / "new 100%")
    (source_dir / "more").mkdir(parents=True)
    huge_payload = b"x" * 9_000_000
    plain_records = [
        make_arc_record(f"http://copy.test/{n}", HTTP_HEADER + LARGE_PAYLOAD)
        for n in range(250)
    ]
    plain_records += [
        make_arc_record("http://small.test/", HTTP_HEADER + LARGE_PAYLOAD[:999])
    ] * 2
    gzip_records = [
        make_arc_header(2),
        make_arc_record(
            "http://first.test/", HTTP_HEADER + LARGE_PAYLOAD, 2, date="19950101000000"
        ),
        make_arc_record("http://empty.test/", HTTP_HEADER, 2),
        make_arc_record("http://huge.test/", HTTP_HEADER + huge_payload, 2),
    ]
    (source_dir / "a.arc").write_bytes(
        b"".join([make_arc_header(1), *plain_records, b"rubbish\n"])
    )
    (source_dir / "more" / "a.arc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )

    manifest_df = convert_arc_files(spark, str(source_dir), target_dir)
    assert collect_sorted_tuples(manifest_df, "records", "revisits", "damaged") == [
        (4, 0, 0),
        (253, 250, 1),
    ]
    records_df = join_original_records(read_warc_files(spark, target_dir), "url")
    assert collect_sorted_tuples(records_df, "record_id") == collect_sorted_tuples(
        list_arc_records(spark, str(source_dir)), "record_id"
    )
    assert collect_sorted_tuples(
        records_df.filter("record_type = 'response'"), "url", "payload"
    ) == [
        ("http://empty.test/", b""),
        ("http://first.test/", LARGE_PAYLOAD),
        ("http://huge.test/", huge_payload),
        *[("http://small.test/", LARGE_PAYLOAD[:999])] * 2,
    ]
    revisits_df = records_df.filter("record_type = 'revisit'")
    expected = ("http://first.test/", sha1(LARGE_PAYLOAD).hexdigest(), 0)
    assert (
        collect_sorted_tuples(
            revisits_df, "original.url", "payload_digest", "payload_bytes"
        )
        == [expected] * 250
    )

    with pytest.raises(FileExistsError):
        convert_arc_files(spark, str(source_dir), target_dir)
    other_target_dir = str(tmp_path / "other")
    convert_arc_files(
        spark,
        str(source_dir),
        other_target_dir,
        precedence=F.col("url") != "http://copy.test/7",
    )
    large_payloads_df = read_warc_files(spark, other_target_dir).filter(
        "payload_bytes = 1000"
    )
    assert collect_sorted_tuples(large_payloads_df, "url") == [("http://copy.test/7",)]


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert convert_arc_files(spark, str(tmp_path), str(tmp_path / "new")).isEmpty()
    assert read_warc_files(spark, str(tmp_path)).isEmpty()
