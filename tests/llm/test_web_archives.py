"""Tests for ARC-to-WARC conversion. All captures, valid or corrupt, are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrame

from tests.compare import collect_tuples
from tramyard.llm.files import list_files
from tramyard.llm.web_archives import convert_arc, read_warc, resolve_revisits

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# A payload that looks like the end of a record and the header of another.
HEADER_LIKE_PAYLOAD = (
    b"\r\n\r\nhttp://example.org/fake 192.0.2.9 20010101000000 text/html 3\n\xff\x00"
)


def make_arc_record(header_line: str, content: bytes) -> bytes:
    return f"{header_line} {len(content)}\n".encode("latin-1") + content + b"\n"


ARC_V1_RECORDS = [
    make_arc_record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain", b"1 0 Test\nURL ...\n"
    ),
    make_arc_record(
        "http://example.org/a b\xe9 192.0.2.1 19961104142103 text/html",
        HTTP_HEADERS + HEADER_LIKE_PAYLOAD,
    ),
    make_arc_record(
        "dns:example.org 192.0.2.53 199611041421 text/dns",
        b"example.org. IN A 192.0.2.1",
    ),
    b"stray bytes\n",
    make_arc_record(
        "ftp://example.org/f 0.0.0.0 19961399000000 no-type", HEADER_LIKE_PAYLOAD
    ),
    make_arc_record(
        "http://example.org/empty 192.0.2.1 19961105000000 text/html; charset=x",
        HTTP_HEADERS,
    ),
]
ARC_V2_RECORDS = [
    make_arc_record(
        "filedesc://two.arc 0.0.0.0 19950101000000 text/plain 200 - - 0 two.arc",
        b"2 0 Test\n",
    ),
    make_arc_record(
        "http://example.org/b 192.0.2.2 19950102030405 text/html 200 - - 9 two",
        HTTP_HEADERS + HEADER_LIKE_PAYLOAD,
    ),
    make_arc_record(
        "ftp://example.org/g 192.0.2.2 19950103000000 image/gif 200 - - 99 two.arc",
        b"GIF",
    ),
    b"http://example.org/cut 192.0.2.2 19950104000000 text/html 200 - - 1 two.arc 9999999999\n"
    + HTTP_HEADERS,
]


def sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def members(folder: Path) -> list[dict]:
    """Return each gzip member's header fields and `block`, asserting it is one valid WARC record."""
    records = []
    for path in sorted(folder.glob("*.warc.gz")):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            remaining = decompressor.unused_data
            assert (version, block[int(fields["Content-Length"]) :]) == (
                "WARC/1.1",
                b"\r\n\r\n",
            )
            assert fields["WARC-Block-Digest"] == sha1_digest(block[:-4])
            assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
            records.append(fields | {"block": block[:-4]})
    return records


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory) -> DataFrame:
    folder = tmp_path_factory.mktemp("crawl") / "città 100%"
    (folder / "more").mkdir(parents=True)
    (folder / "crawl.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (folder / "more/crawl.arc.gz").write_bytes(
        b"".join(map(gzip.compress, ARC_V2_RECORDS))
    )
    return list_files(spark, str(folder))


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, crawl, tmp_path):
    report_df = convert_arc(crawl, str(tmp_path))
    assert collect_tuples(report_df, "n_records", "n_revisits", "n_skipped_bytes") == [
        (4, 0, 0),
        (5, 1, 11),
    ]

    written = members(tmp_path)
    assert len({fields["WARC-Record-ID"] for fields in written}) == 9
    by_uri = {fields.get("WARC-Target-URI"): fields for fields in written}
    field_names = "WARC-Type", "WARC-Date", "WARC-IP-Address", "block"
    dns_block = b"example.org. IN A 192.0.2.1"
    assert {
        uri: tuple(map(fields.get, field_names))
        for uri, fields in by_uri.items()
        if uri
    } == {
        "http://example.org/a%20b%E9": (
            "revisit",
            "1996-11-04T14:21:03Z",
            "192.0.2.1",
            HTTP_HEADERS,
        ),
        "dns:example.org": (
            "response",
            "1996-11-04T14:21:00Z",
            "192.0.2.53",
            dns_block,
        ),
        "ftp://example.org/f": (
            "resource",
            "1970-01-01T00:00:00Z",
            None,
            HEADER_LIKE_PAYLOAD,
        ),
        "http://example.org/empty": (
            "response",
            "1996-11-05T00:00:00Z",
            "192.0.2.1",
            HTTP_HEADERS,
        ),
        "http://example.org/b": (
            "response",
            "1995-01-02T03:04:05Z",
            "192.0.2.2",
            HTTP_HEADERS + HEADER_LIKE_PAYLOAD,
        ),
        "ftp://example.org/g": (
            "resource",
            "1995-01-03T00:00:00Z",
            "192.0.2.2",
            b"GIF",
        ),
        "http://example.org/cut": (
            "response",
            "1995-01-04T00:00:00Z",
            "192.0.2.2",
            HTTP_HEADERS,
        ),
    }
    revisit = by_uri["http://example.org/a%20b%E9"]
    original = by_uri["http://example.org/b"]
    assert revisit["WARC-Refers-To"] == original["WARC-Record-ID"]
    assert (
        revisit["WARC-Payload-Digest"]
        == original["WARC-Payload-Digest"]
        == sha1_digest(HEADER_LIKE_PAYLOAD)
    )
    assert by_uri["ftp://example.org/g"]["Content-Type"] == "image/gif"
    assert by_uri["http://example.org/cut"]["WARC-Truncated"] == "unspecified"
    assert by_uri[None]["WARC-Type"] == "warcinfo"

    records_df = read_warc(list_files(spark, str(tmp_path)))
    resolved_df = resolve_revisits(records_df).filter("original.record_id <> record_id")
    assert collect_tuples(resolved_df, "date", "original.payload") == [
        (revisit["WARC-Date"], HEADER_LIKE_PAYLOAD)
    ]
    read_back = collect_tuples(records_df, "record_id", "binary(http_head) || payload")
    assert read_back == sorted(
        (fields["WARC-Record-ID"], fields["block"]) for fields in written
    )


@pytest.mark.parametrize(
    ("options", "revisits"),
    [
        ({"precedence": "target_uri"}, ["http://example.org/b"]),
        (
            {"min_revisit_bytes": len(HEADER_LIKE_PAYLOAD)},
            ["http://example.org/a%20b%E9"],
        ),
        ({"min_revisit_bytes": len(HEADER_LIKE_PAYLOAD) + 1}, []),
    ],
)
def test_options_control_revisit_selection(crawl, tmp_path, options, revisits):
    convert_arc(crawl, str(tmp_path), **options)
    assert [
        r["WARC-Target-URI"] for r in members(tmp_path) if "WARC-Refers-To" in r
    ] == revisits


def test_conversion_is_deterministic_and_reader_detects_corruption(
    spark, crawl, tmp_path
):
    outputs = []
    for name in ("first", "second"):
        convert_arc(crawl, f"{tmp_path}/{name}")
        outputs.append(
            {path.name: path.read_bytes() for path in (tmp_path / name).iterdir()}
        )
    assert outputs[0] == outputs[1]

    uncompressed = b"".join(map(gzip.decompress, outputs[0].values()))
    (tmp_path / "first/damaged.warc").write_bytes(
        uncompressed.replace(b"\nGIF", b"\nGIT")
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_warc(list_files(spark, f"{tmp_path}/first")).collect()


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert convert_arc(list_files(spark, str(tmp_path)), f"{tmp_path}/warc").isEmpty()
    assert read_warc(list_files(spark, f"{tmp_path}/warc")).isEmpty()


def test_recovers_records_from_corrupt_gzip_without_affecting_other_files(
    spark, tmp_path
):
    header_line = "http://example.org/long 192.0.2.1 19961104142103 text/html"
    records = [
        *ARC_V1_RECORDS[:2],
        make_arc_record(header_line, HTTP_HEADERS + bytes(range(256)) * 9000),
    ]
    valid_gzip = b"".join(map(gzip.compress, records))
    contents = {
        "corrupt": valid_gzip + b"\x1f\x8bno member",
        "cut": valid_gzip[:-60],
        "sound": valid_gzip,
    }
    (tmp_path / "crawl").mkdir()
    for name, content in contents.items():
        (tmp_path / f"crawl/{name}.arc.gz").write_bytes(content)

    report_df = convert_arc(list_files(spark, f"{tmp_path}/crawl"), f"{tmp_path}/warc")

    actual = collect_tuples(report_df, "source", "n_records", "is_damaged")
    assert [row[1:] for row in actual] == [(3, True), (3, True), (3, False)]
    [truncated] = [
        member for member in members(tmp_path / "warc") if "WARC-Truncated" in member
    ]
    assert len(truncated["block"]) > 2_000_000 and truncated["block"] in records[-1]
