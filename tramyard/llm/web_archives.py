"""Convert a crawl from the legacy ARC format to WARC, deduplicating payloads.

Payloads are never shuffled. The first pass computes each capture's digest, an aggregation selects
the original for each digest, and the second pass rewrites every file with duplicates as revisit
records. Each task streams one file at a time and holds a single record in memory. Input files are
passed as a DataFrame of URIs, such as the one returned by `files.list_files`.
"""

import hashlib
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tramyard.llm.archive_records import (
    REVISIT_PROFILE,
    ArcReader,
    ArcRecord,
    open_decompressed,
    digest,
    is_damaged,
    record_id,
    split_http_response,
    build_warc_record,
    parse_warc_records,
)
from tramyard.llm.files import (
    create_empty_folder,
    repartition_by_file,
    open_file,
    published,
)
from tramyard.llm.frames import materialize
from tramyard.operators.basics import aggregate_by, summarize_for_join

_ARC_RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, target_uri string, date string, "
    "http_head string, payload_bytes bigint, payload_digest string, is_truncated boolean"
)
_WARC_RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "http_head string, payload_bytes bigint, payload_digest string, payload binary"
)
_REPORT_SCHEMA = (
    "source string, file string, n_records bigint, n_revisits bigint, n_skipped_bytes bigint, "
    "is_damaged boolean"
)
_ROWS_PER_BATCH = 256


def convert_arc(
    files: DataFrame,
    warc_folder: str,
    precedence: str = "date",
    min_revisit_bytes: int = 0,
    compression_level: int = 1,
) -> DataFrame:
    """Convert each ARC `file` to a WARC file in a new `warc_folder` and return a per-file report.

    Supports ARC versions 1 and 2, plain or gzipped. File headers become `warcinfo` records, HTTP
    and DNS captures become `response` records, and everything else becomes a `resource` record.

    Responses with identical payloads of at least `min_revisit_bytes` are deduplicated: the first
    by `precedence`, a SQL expression over the columns of `read_arc`, is kept and the rest become
    `revisit` records. Nulls sort last, and ties are broken by file and offset. Truncated captures
    are flagged and never deduplicated.

    Bytes outside any record are skipped and counted. A truncated or corrupt gzip file is converted
    up to the point of failure and reported as `is_damaged`. Empty input writes no files.
    """
    output_dir = create_empty_folder(files.sparkSession, warc_folder)
    responses = read_arc(files).where(
        f"record_type = 'response' AND NOT is_truncated AND payload_bytes >= {min_revisit_bytes}"
    )
    revisits = _find_revisits(responses.withColumn("rank", expr(precedence)))

    def convert_file(row: dict, stream: BinaryIO) -> Iterator[tuple]:
        originals = {
            revisit["offset"]: revisit["original"] for revisit in row["revisits"] or ()
        }
        warc_name = _warc_file_name(row["file"])
        reader = ArcReader(stream)
        counts = Counter()
        with published(output_dir, warc_name) as sink:
            for capture in reader:
                original = originals.get(capture.offset)
                record = _to_warc_record(capture, row["file"], original)
                sink.write(
                    zlib.compress(record, compression_level, wbits=16 + zlib.MAX_WBITS)
                )
                counts[original is not None] += 1
        error_stats = reader.n_skipped_bytes, is_damaged(stream)
        yield row["file"], warc_name, counts.total(), counts[True], *error_stats

    file_revisits = materialize(
        files.select("file").join(revisits, "file", "left"), "revisits"
    )
    return materialize(
        _map_files(
            repartition_by_file(file_revisits, "file"), convert_file, _REPORT_SCHEMA
        ),
        "conversion",
    )


def read_arc(files: DataFrame) -> DataFrame:
    """Return one row per record in each ARC `file`, including its payload digest."""

    def parse_file(row: dict, stream: BinaryIO) -> Iterator[tuple]:
        for capture in ArcReader(stream):
            yield (
                *(row["file"], capture.offset, capture.record_type, capture.target_uri),
                *(
                    capture.date,
                    capture.http_head.decode("latin-1"),
                    len(capture.payload),
                ),
                *(digest(capture.payload), capture.is_truncated),
            )

    return _map_files(files.select("file"), parse_file, _ARC_RECORD_SCHEMA)


def read_warc(files: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Return one row per record in each WARC `file`. Corrupt records raise an error.

    `payload_digest` is computed from the stored payload. Revisit records have no payload, so they
    report their declared digest, and `refers_to` holds the `record_id` of the original record.
    """

    def parse_file(row: dict, stream: BinaryIO) -> Iterator[tuple]:
        for headers, block in parse_warc_records(stream):
            is_http = headers.get("content-type", "").startswith("application/http")
            http_head, payload = split_http_response(block) if is_http else (b"", block)
            declared_digest = headers.get("warc-payload-digest", "")
            payload_digest = (
                declared_digest
                if headers["warc-type"] == "revisit"
                else digest(payload)
            )
            if (
                declared_digest.startswith("sha1:")
                and declared_digest != payload_digest
            ):
                raise ValueError(
                    f"{headers['warc-record-id']} in {row['file']} is damaged"
                )
            header_names = "record-id", "type", "target-uri", "date", "refers-to"
            yield (
                *(headers.get(f"warc-{name}") for name in header_names),
                *(http_head.decode("latin-1"), len(payload), payload_digest),
                payload if with_payloads else None,
            )
        if is_damaged(stream):
            raise ValueError(f"{row['file']} is damaged")

    records = _map_files(files.select("file"), parse_file, _WARC_RECORD_SCHEMA)
    return records if with_payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add an `original` column to the output of `read_warc`: the record that stores the payload.

    Non-revisit records are their own original. It is null if the referenced record is missing.
    """
    records = materialize(records, "records")
    originals = records.where("record_type <> 'revisit'").withColumn(
        "original", struct("*")
    )
    lookup = originals.selectExpr("record_id AS refers_to", "original")
    revisits = records.where("record_type = 'revisit'").join(
        lookup, "refers_to", "left"
    )
    return originals.unionByName(revisits)


def _find_revisits(responses: DataFrame) -> DataFrame:
    """List each duplicate's `offset` and `original` per `file`. The lowest `rank` is the original."""
    sort_key = (
        "struct(rank IS NULL AS is_last, rank, file, offset, target_uri, date) AS claim"
    )
    candidates = materialize(
        responses.selectExpr("payload_digest", sort_key), "captures"
    )
    originals = summarize_for_join(
        candidates, ["payload_digest"], n="count(*)", original="min(claim)"
    )
    duplicates = candidates.join(originals.where("n > 1"), "payload_digest").where(
        "claim <> original"
    )
    revisits_expr = "collect_list(struct(claim.offset, original))"
    return aggregate_by(duplicates, ["claim.file AS file"], revisits=revisits_expr)


def _to_warc_record(capture: ArcRecord, file: str, original: dict | None) -> bytes:
    """Serialise an ARC record as a WARC record, or as a revisit record if `original` is given."""
    headers = {
        "WARC-Type": "revisit" if original else capture.record_type,
        "WARC-Record-ID": record_id(file, capture.offset),
        "WARC-Date": capture.date,
    }
    if capture.record_type == "warcinfo":
        warcinfo_headers = {
            "WARC-Filename": _warc_file_name(file),
            "Content-Type": "text/plain",
        }
        return build_warc_record(headers | warcinfo_headers, capture.payload)

    media_type = capture.fields["content_type"]
    valid_media_type = (
        media_type if "/" in media_type and media_type.isprintable() else None
    )
    headers |= {
        "WARC-Target-URI": capture.target_uri,
        "WARC-IP-Address": capture.ip_address,
        "WARC-Payload-Digest": digest(capture.payload),
        "WARC-Truncated": "unspecified" if capture.is_truncated else None,
        "Content-Type": (
            "application/http;msgtype=response"
            if capture.http_head
            else valid_media_type
        ),
    }
    if not original:
        return build_warc_record(headers, capture.http_head + capture.payload)
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record_id(original["file"], original["offset"]),
        "WARC-Refers-To-Target-URI": original["target_uri"],
        "WARC-Refers-To-Date": original["date"],
    }
    return build_warc_record(headers, capture.http_head)


def _warc_file_name(arc_file: str) -> str:
    """Build the output name from the ARC stem plus a path hash to avoid cross-folder collisions."""
    stem = arc_file.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
    return f"{stem}-{hashlib.sha256(arc_file.encode()).hexdigest()[:12]}.warc.gz"


def _map_files(
    files: DataFrame,
    process_file: Callable[[dict, BinaryIO], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Flat-map `process_file` over each row of `files` and the decompressed stream of its `file`."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file_row in (row for batch in batches for row in batch.to_pylist()):
            with open_file(file_row["file"]) as source:
                output_rows = process_file(file_row, open_decompressed(source))
                while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return files.mapInArrow(process_partition, schema)
