"""Read and write WARC 1.1 web archives (ISO 28500), deduplicating payloads with revisit records.

Tasks stream the archives directly, so the folder must be accessible to PyArrow on every executor.
Each task attempt writes its own files, and the *manifest*, a table committed by Spark, lists only
those from successful attempts. Orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.errors import InputError
from scorewright.llm import frames, tasks
from scorewright.operators.lookup import lookup
from scorewright.sources import storage

MANIFEST_SCHEMA = "archive string, records long, bytes long"
RECORD_SCHEMA = (
    "archive string, record_number long, page_id long, url string, captured_micros long, "
    "record_type string, refers_to long, payload_bytes long, payload_digest string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEX_DIGEST = re.compile("sha256:([0-9a-f]{64})")
_MANDATORY_FIELDS = {"warc-type", "warc-date", "content-length"}
_HADOOP_S3 = re.compile("^s3[an]://")
_NO_URL = "about:invalid"
_PRINTABLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record. Revisits have the original payload's size and digest, but no payload."""

    archive: str
    record_number: int
    page_id: int | None
    url: str | None
    captured_micros: int
    record_type: str
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**28,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    time_col: str | None = None,
) -> DataFrame:
    """Write one gzip member per row into a new ``folder`` and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest
    id becomes the response record and the rest become revisit records. Duplicate rows are all
    written, with the same record type. Null HTML becomes an empty payload, a null timestamp becomes
    the Unix epoch, and a row with a null id is never the target of a revisit. URL characters outside
    printable ASCII are percent-encoded; a null URL round-trips as null. Other columns are ignored,
    and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    if storage.is_file(spark, f"{folder}/manifest/_SUCCESS"):
        raise InputError(f"{folder} already holds archives")
    timestamp = (
        frames.as_column(time_col).cast("timestamp")
        if time_col
        else F.timestamp_micros(F.lit(0))
    )
    capture = F.struct(
        frames.as_column(id_col).cast("long").alias("page_id"),
        frames.propagate_null(url_col, frames.to_valid_text(url_col)).alias("url"),
        F.coalesce(F.unix_micros(timestamp), F.lit(0)).alias("micros"),
    )
    captures = pages.select(capture, frames.to_utf8_bytes(html_col)).toDF(
        "capture", "payload"
    )
    captures = captures.withColumn("digest", F.sha2("payload", 256))
    output_uri = storage.qualify_path(spark, folder)

    with frames.scratch_workspace(spark, "warc") as scratch:
        capture_with_id = F.when(F.col("capture.page_id").isNotNull(), F.col("capture"))
        originals = scratch.table(
            captures.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min(capture_with_id).alias("original"), F.count("*").alias("count"))
            .filter("count > 1")
            .drop("count")
        )
        records = lookup(
            captures, originals, ["digest"], frames.estimate_size_bytes(originals)
        )
        records = records.select("capture", "payload", "digest", "original")
        manifest = tasks.map_rows(
            records,
            lambda partition: _write(partition, output_uri, archive_bytes),
            MANIFEST_SCHEMA,
        )
        manifest.write.mode("append").parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest written by ``write_archives``: each archive's path, record count and size."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """Read response and revisit records, with payloads, from the files in the ``archive`` column."""

    def read_partition(paths: Iterator[tuple]) -> Iterator[Record]:
        return chain.from_iterable(read_records(path) for (path,) in paths)

    return tasks.map_rows(
        repartition_archives(manifest),
        read_partition,
        f"{RECORD_SCHEMA}, payload binary",
    )


def repartition_archives(manifest: DataFrame) -> DataFrame:
    """Repartition the manifest's archive paths to roughly one per partition."""
    return manifest.select("archive").repartitionByRange(
        max(1, manifest.count()), "archive"
    )


def read_records(archive: str) -> Iterator[Record]:
    """Stream the captures in a plain or gzipped archive. Raise ``InputError`` on a corrupt record."""
    file_system, path = _resolve_file_system(archive)
    with file_system.open_input_stream(path, compression="detect") as source:
        stream, record_number = io.BufferedReader(source, 2**20), 0
        while version := stream.readline(64):
            if not version.startswith(b"WARC/1."):
                raise InputError(
                    f"record {record_number} of {archive} is not a WARC record"
                )
            fields = _read_fields(stream)
            if (
                _MANDATORY_FIELDS - fields.keys()
                or not fields["content-length"].isdecimal()
            ):
                raise InputError(
                    f"record {record_number} of {archive} has a damaged header"
                )
            block = stream.read(int(fields["content-length"]))
            expected_digest = fields.get("warc-block-digest", "")
            digest_mismatch = _HEX_DIGEST.fullmatch(
                expected_digest
            ) and expected_digest != _labelled_digest(block)
            if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or digest_mismatch:
                raise InputError(f"record {record_number} of {archive} is damaged")
            if fields["warc-type"] in ("response", "revisit"):
                yield _parse_record(archive, record_number, fields, block)
            record_number += 1


def _parse_record(
    archive: str, record_number: int, fields: dict[str, str], block: bytes
) -> Record:
    http_header, _, payload = block.partition(_BLANK_LINE)
    if fields["warc-type"] == "response":
        payload_fields = (len(payload), hashlib.sha256(payload).hexdigest(), payload)
    else:
        digest_match = _HEX_DIGEST.fullmatch(fields.get("warc-payload-digest", ""))
        payload_size = _int_or_none(
            _read_fields(io.BytesIO(http_header)).get("content-length")
        )
        payload_fields = (payload_size, digest_match and digest_match[1], None)
    url = fields.get("warc-target-uri", _NO_URL)
    return Record(
        archive,
        record_number,
        _int_or_none(fields.get("page-id")),
        None if url == _NO_URL else url,
        (datetime.fromisoformat(fields["warc-date"]) - _EPOCH) // _MICROSECOND,
        fields["warc-type"],
        _int_or_none(fields.get("refers-to-page-id")),
        *payload_fields,
    )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _int_or_none(value: str | None) -> int | None:
    return None if value is None else int(value)


def _write(rows: Iterator[tuple], folder: str, archive_bytes: int) -> Iterator[tuple]:
    members = (
        gzip.compress(_serialize_record(*row), compresslevel=4, mtime=0) for row in rows
    )
    for first_member in members:
        filename = f"part-{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        bytes_written = 0
        file_system, path = _resolve_file_system(folder)
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{filename}", compression=None, buffer_size=2**20
        ) as out:
            for member in chain([first_member], members):
                record_count, bytes_written = (
                    record_count + 1,
                    bytes_written + out.write(member),
                )
                if bytes_written >= archive_bytes:
                    break
        yield f"{folder}/{filename}", record_count, bytes_written


def _serialize_record(
    capture: dict, payload: bytes, digest: str, original: dict | None
) -> bytes:
    is_revisit = original is not None and original["page_id"] != capture["page_id"]
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if is_revisit else payload
    )
    record_id, url, date = _record_identity(capture, digest)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": _labelled_digest(block),
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        field_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields |= zip(field_names, _record_identity(original, digest))
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "Refers-To-Page-ID": original["page_id"],
        }
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _record_identity(capture: dict, digest: str) -> tuple[str, str, str]:
    """Return the record id, URI and date. The id is deterministic so revisits can reference it."""
    url = (
        _NO_URL
        if capture["url"] is None
        else quote(capture["url"], safe=_PRINTABLE_ASCII)
    )
    date = (
        (_EPOCH + capture["micros"] * _MICROSECOND).isoformat().replace("+00:00", "Z")
    )
    record_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{url} {date} {capture['page_id']} {digest}"
    )
    return f"<{record_uuid.urn}>", url, date


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _labelled_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to a PyArrow file system and path.

    Unlike PyArrow, Hadoop leaves ``file:/...`` paths unescaped and uses the s3a and s3n schemes.
    """
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(_HADOOP_S3.sub("s3://", location))
