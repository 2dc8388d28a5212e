"""Tests for WARC parsing and revisit resolution. All records, including malformed ones, are synthetic."""

from __future__ import annotations

import gzip
from random import Random

from pyspark.sql.functions import lit

from tests.samples import rows_of
from tests.settings import CLUSTER_LIKE_CONF, session_settings
from trade_lake.llm.warc import canonicalise_url, parse_records, resolve_revisits
from trade_lake.llm.warc_files import read_records

NOT_MODIFIED_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)
DIGEST_HEADER = "WARC-Payload-Digest: sha1:X"


def make_warc_record(record_id, record_type, url, offset_seconds, block, *more):
    date = (
        offset_seconds
        and f"2025-01-01T00:{offset_seconds // 60:02}:{offset_seconds % 60:02}Z"
    )
    fields = {
        "WARC-Type": record_type,
        "warc-record-id": record_id,
        "WARC-Target-URI": url,
        "WARC-Date": date,
    }
    lines = [
        "WARC/1.1",
        *[f"{field}: {value}" for field, value in fields.items() if value],
        *more,
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def make_http_response(status, headers, payload=b""):
    return "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode() + payload


def make_response_record(record_id, url, offset_seconds, *headers, status=200, more=()):
    return make_warc_record(
        record_id,
        "response",
        url,
        offset_seconds,
        make_http_response(status, headers, f"page {record_id}".encode()),
        *more,
    )


def make_revisit_record(record_id, url, offset_seconds, *headers, more=()):
    return make_warc_record(
        record_id,
        "revisit",
        url,
        offset_seconds,
        make_http_response(304, headers),
        NOT_MODIFIED_HEADER,
        *more,
    )


def parse_raw_records(spark, records):
    return parse_records(
        spark.createDataFrame([(raw,) for raw in records], "record binary")
    )


def test_parse_records_extracts_headers_and_exact_payload(spark):
    payload = bytes(range(256)) * 4000 + b"\r\n\r\nend"
    block = make_http_response(
        200, ["Set-Cookie: a", "Set-Cookie:b:c ", "X-Long: one", "\ttwo"], payload
    )
    records = [
        make_warc_record("a", "response", "http://é.org", 1, block),
        make_warc_record("b", "revisit", None, None, b""),
    ]
    records += [None, b"\xff"]
    headers = [("Set-Cookie", "a"), ("Set-Cookie", "b:c"), ("X-Long", "one two")]
    assert rows_of(
        parse_raw_records(spark, records),
        "record_id",
        "target_uri",
        "status",
        "headers",
        "payload",
    ) == [
        *[(None, None, None, None, None)] * 2,
        ("a", "http://é.org", 200, headers, payload),
        ("b", None, None, None, None),
    ]


def test_read_records_recovers_intact_records_from_corrupt_files(spark, tmp_path):
    nested_record = make_response_record("inner", "http://a.org", 1)
    first = make_warc_record(
        "a", "response", "http://a.org", 1, make_http_response(200, [], nested_record)
    )
    second = make_revisit_record("b", "http://a.org", 2)
    (tmp_path / "plain 100%.warc").write_bytes(first + b"stray\r\n" + second)
    (tmp_path / "packed.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)[:40]
    )
    (tmp_path / "notes.txt").write_bytes(second)
    actual = rows_of(
        parse_records(read_records(spark, str(tmp_path))), "record_id", "payload"
    )
    assert actual == [("a", nested_record)] * 3 + [("b", b"")] * 2


def test_canonicalise_url(spark):
    cases = {
        "<HTTP://A.org:80>": "http://a.org/",
        "https://a.org:443/P?b=1&utm_source=x&a=2#top": "https://a.org/P?a=2&b=1",
        "https://a.org:80/?gclid=1": "https://a.org:80/",
        "a.org/path": None,
        None: None,
    }
    urls_df = spark.createDataFrame(list(enumerate(cases)), "n int, url string")
    assert rows_of(urls_df.select("n", canonicalise_url("url"))) == list(
        enumerate(cases.values())
    )


def test_resolve_revisits_classifies_outcomes(spark):
    etag = 'ETag: "1"'
    other_etag = 'ETag: "2"'
    last_modified = "Last-Modified: Wed, 01 Jan 2025 00:00:00 GMT"
    records = [
        *[make_response_record("a1", "http://a.org", 10, etag, last_modified)] * 2,
        make_response_record("a2", "http://a.org/", 20, other_etag, status=404),
        make_response_record(
            "a3", "http://a.org/", 21, other_etag, more=["WARC-Truncated: length"]
        ),
        make_response_record("a4", "http://a.org/", 30, etag),
        make_response_record(
            "a5", "http://a.org/", 30, 'ETag: W/"2"', more=[DIGEST_HEADER]
        ),
        make_response_record(None, "http://a.org/", 31, etag),
        make_response_record("a6", None, 1, etag),
        make_revisit_record(None, "http://a.org/", 11, etag),
    ]
    cases = {
        make_revisit_record("r0", "http://a.org/", 10, etag): (None, "no_original"),
        make_revisit_record("r1", "HTTP://A.ORG/#x", 29, etag): ("a1", "resolved"),
        make_revisit_record("r2", "http://a.org/", 30, 'etag: W/"1"'): (
            "a1",
            "resolved",
        ),
        make_revisit_record("r3", "http://a.org/", 15, last_modified): (
            "a1",
            "resolved",
        ),
        make_revisit_record("r4", "http://a.org/", 15, other_etag, last_modified): (
            "a1",
            "validator_mismatch",
        ),
        make_revisit_record("r5", "http://a.org/", 40, other_etag): (
            "a5",
            "validator_mismatch",
        ),
        make_revisit_record("r6", "http://a.org/", 40, last_modified): (
            "a5",
            "no_validator",
        ),
        make_warc_record(
            "r7",
            "revisit",
            "http://a.org/",
            40,
            b"",
            NOT_MODIFIED_HEADER,
            DIGEST_HEADER,
        ): ("a5", "resolved"),
        make_revisit_record("r8", None, 40, etag): (None, "no_original"),
        make_revisit_record("r9", "http://a.org/", None, etag): (None, "no_original"),
    }
    records_df = parse_raw_records(spark, [*records, *cases, *cases]).withColumns(
        dict.fromkeys(("url", "outcome", "full"), lit(1))
    )
    actual = rows_of(
        resolve_revisits(records_df), "record_id", "original_id", "outcome", "payload"
    )
    assert [row[1:3] for row in actual] == list(cases.values())
    assert all(
        payload == (f"page {original_id}".encode() if outcome == "resolved" else None)
        for _, original_id, outcome, payload in actual
    )


def test_only_permitted_headers_are_updated(spark):
    original_headers = [
        "Content-Length: 6",
        "ETag: 1",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Hop: old",
        "Server: s",
    ]
    revisit_headers = [
        "content-length: 0",
        "etag: 1",
        "SET-COOKIE: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
    ]
    revisit_headers += ["Age: 1", "Age: 2"]
    records = [
        make_response_record("a", "http://a.org", 1, *original_headers),
        make_revisit_record("r", "http://a.org", 2, *revisit_headers),
    ]
    merged_headers = [
        ": ".join(header)
        for header in resolve_revisits(parse_raw_records(spark, records))
        .first()
        .headers
    ]
    assert merged_headers == [
        "Content-Length: 6",
        "X-Hop: old",
        "Server: s",
        "etag: 1",
        "SET-COOKIE: c",
        "Age: 1",
        "Age: 2",
    ]


def test_resolve_revisits_matches_brute_force_on_skewed_urls(spark):
    rng = Random(1)
    urls = ["http://hot.org/"] * 20 + [f"http://{n}.org/" for n in range(20)]
    captures = [(f"{n:04}", rng.choice(urls), rng.randint(1, 300)) for n in range(1500)]
    originals = captures[:100]
    revisits = captures[100:]
    expected = []
    for record_id, url, revisit_time in revisits:
        candidates = [
            (capture_time, original_id)
            for original_id, original_url, capture_time in originals
            if original_url == url and capture_time < revisit_time
        ]
        expected.append(
            (record_id, f"page {max(candidates)[1]}".encode() if candidates else None)
        )
    records = [make_response_record(*original, "ETag: 1") for original in originals] + [
        make_revisit_record(*revisit, "ETag: 1") for revisit in revisits
    ]
    with session_settings(spark, CLUSTER_LIKE_CONF):
        assert (
            rows_of(
                resolve_revisits(parse_raw_records(spark, records)),
                "record_id",
                "payload",
            )
            == expected
        )


def test_resolve_revisits_handles_empty_input(spark):
    assert resolve_revisits(parse_raw_records(spark, [])).collect() == []
