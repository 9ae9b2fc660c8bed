"""Tests for WARC derivatives using synthetic archives. Corrupt records are intentional."""

import gzip
import json

import pytest

from fraudloom.llm.derivatives import build_derivatives
from fraudloom.llm.markup import parse_page
from fraudloom.llm.warc import (
    Message,
    verify_digest,
    compute_digest,
    format_record,
    read_archives,
    write_archives,
)
from tests.llm.made_up import LONG_TEXT, with_conflicting_columns
from tests.support.rows import to_multiset, make_df

PAGE = """<!DOCTYPE html><title>A &amp; B</title><meta name=author content="N. N.">
<script src='/s.js'>var t = "</p>";</script><!-- <a href=hidden> -->
<h1>Caf&eacute;</h1><p>1 < 2, <b>b</b>old <A HREF="/x?a=1&amp;b" title="a>b">link</a><br>ж"""


def make_response_record(
    name: str, body: bytes, *headers: str, **fields: str | None
) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    default_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:example:{name}>",
        "WARC-Date": "2024-02-27T00:00:00Z",
        "WARC-Target-URI": f"https://example.org/{name}",
        "WARC-Block-Digest": compute_digest(block),
        "WARC-Payload-Digest": compute_digest(body),
    }
    return format_record((default_fields | fields).items(), block)


def collect_derivatives(spark, records: dict | list) -> list:
    records = records.items() if isinstance(records, dict) else records
    df = with_conflicting_columns(make_df(spark, records, "name string, record binary"))
    return build_derivatives(df.withColumn("warc_type", df.name), key="name").collect()


def get_record_block(row) -> bytes:
    record = Message(row.record)
    return record.body[: record.declared_length]


def test_derivatives_reference_source_response_and_preserve_headers(spark):
    record = make_response_record(
        "a", PAGE.encode(), "Content-Type: text/html", "Vary: a", "Vary: b,\r\n c"
    )
    source = Message(record)
    metadata, conversion = collect_derivatives(spark, {"a": record})
    for row in (metadata, conversion):
        derived = Message(row.record)
        assert (
            derived.get("WARC-Refers-To")
            == row.refers_to
            == source.get("WARC-Record-ID")
        )
        assert all(
            derived.get(name) == source.get(name)
            for name in ("WARC-Target-URI", "WARC-Date")
        )
        assert (
            verify_digest(derived.get("WARC-Block-Digest"), get_record_block(row))
            and row.digests_hold
        )
        assert row.source_payload_digest == source.get("WARC-Payload-Digest")
    assert Message(metadata.record).get("WARC-Concurrent-To") == conversion.record_id
    assert get_record_block(conversion).decode() == "Café\n1 < 2, bold link\nж"

    envelope = json.loads(get_record_block(metadata))["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(source.fields)
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http["Headers"] == {"Content-Type": "text/html", "Vary": ["a", "b, c"]}
    assert http["HTML-Metadata"] == {
        "Head": {"Title": "A & B", "Metas": [{"name": "author", "content": "N. N."}]},
        "Links": [
            {"path": "SCRIPT@/src", "url": "/s.js"},
            {"path": "A@/href", "url": "/x?a=1&b"},
        ],
    }


def test_payloads_are_decompressed_and_decoded(spark):
    gzipped = gzip.compress("<p>жук".encode())
    chunks = b"5;x\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    bodies = [
        (chunks, "Transfer-Encoding: chunked", "content-encoding: gzip"),
        ("жук".encode("cp1251"), "Content-Type: text/plain; charset=windows-1251"),
        (
            "<meta charset=koi8-r>жук".encode("koi8-r"),
            "Content-Type: text/html; charset=hex",
        ),
        ("<p>жук".encode("utf-16"),),
    ]
    rows = collect_derivatives(
        spark,
        {str(n): make_response_record(str(n), *body) for n, body in enumerate(bodies)},
    )
    assert [
        get_record_block(r).decode() for r in rows if r.warc_type == "conversion"
    ] == ["жук"] * 4


def test_handles_edge_case_records(spark):
    omitted_fields = dict.fromkeys(
        f"WARC-{n}" for n in ("Record-ID", "Block-Digest", "Payload-Digest")
    )
    records = [
        ("null", None),
        ("cut", make_response_record("cut", b"<p>some text")[:-9]),
        ("request", make_response_record("request", b"", **{"WARC-Type": "request"})),
        (
            "image",
            make_response_record("image", b"\xff\xd8", "Content-Type: image/jpeg"),
        ),
        (
            "packed",
            make_response_record("packed", b"\xffjunk", "Content-Encoding: gzip"),
        ),
        (
            "altered",
            make_response_record("altered", b"<p>old").replace(b"<p>old", b"<p>new"),
        ),
        ("bare", make_response_record("bare", b"", **omitted_fields)),
        *[("long", make_response_record("long", LONG_TEXT.encode()))] * 2,
    ]
    rows = collect_derivatives(spark, records)
    warc_types = ("metadata", "conversion")
    assert to_multiset(
        (r.name, r.warc_type, r.digests_hold, r.problem) for r in rows
    ) == to_multiset(
        [
            ("null", None, None, "malformed record"),
            ("cut", None, None, "malformed record"),
            ("image", "metadata", True, "not text"),
            ("packed", "metadata", True, "payload can't be unpacked"),
            *[("altered", warc_type, False, None) for warc_type in warc_types],
            *[("bare", warc_type, None, None) for warc_type in warc_types],
            *[("long", warc_type, True, None) for warc_type in warc_types * 2],
        ]
    )
    assert rows[-1] == rows[-3] and get_record_block(rows[-1]).decode() == LONG_TEXT
    assert collect_derivatives(spark, []) == []


def test_archives_round_trip_byte_for_byte(spark, tmp_path):
    records = [
        make_response_record(str(n), bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n" * n)
        for n in range(5)
    ]
    write_archives(
        make_df(spark, zip([*records, None]), "record binary"), f"{tmp_path}/out"
    )
    assert to_multiset(
        read_archives(spark, f"{tmp_path}/out").select("record")
    ) == to_multiset(zip(records))

    (tmp_path / "cut.warc.gz").write_bytes(b"".join(map(gzip.compress, records))[:-200])
    result = read_archives(spark, f"{tmp_path}/cut.warc.gz").collect()
    assert [row.record for row in result] == [*records[:4], None]


@pytest.mark.parametrize(
    "opener", ["<a ", '<a href="', "<!--", "<script>", "<script ", "<?"]
)
def test_unclosed_markup_is_parsed_in_one_pass(opener):
    assert parse_page("text" + opener * 100_000).text == "text"
