"""Read WARC 1.1 records as rows, and write rows to `.warc.gz` files with one gzip member per record.

A *record* has three BINARY columns: `warc_header` and `http_header`, each including its terminating blank line,
and `payload`. Concatenating them and appending two CRLFs reproduces the record's exact bytes.
"""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    transform,
    translate,
)

from orbitloom.llm.task_files import split_by_bytes, new_file, open_file
from orbitloom.llm.text import CHUNK_BYTES
from orbitloom.operators.skew import lookup_join, repartition_across_cores
from orbitloom.sources.folders import Folder
from orbitloom.sources.scratch import materialise

RECORD_COLUMNS = ("warc_header", "http_header", "payload")
RECORD_SCHEMA = ", ".join(f"{column} BINARY" for column in RECORD_COLUMNS)

PAGE_ID_FIELD = "Page-ID"
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)

_BLANK_LINE = b"\r\n\r\n"
_RESPONSE_HEADER = (
    "WARC/1.1\r\n"
    "WARC-Type: response\r\n"
    "WARC-Record-ID: %s\r\n"
    "WARC-Date: %s\r\n"
    "WARC-Target-URI: %s\r\n"
    "WARC-Payload-Digest: sha1:%s\r\n"
    f"{PAGE_ID_FIELD}: %s\r\n"
    "Content-Type: application/http; msgtype=response\r\n"
    "Content-Length: %s\r\n\r\n"
)
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base-32 alphabets of Spark's `conv` and of RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_CONTENT_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE = re.compile(rb"(?im)^Content-Type:[ \t]*application/http")


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, the usual encoding in WARC files."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = transform(
        hex_groups, lambda hex_group: lpad(conv(hex_group, 16, 32), 8, "0")
    )
    return translate(array_join(digits, ""), _SPARK_DIGITS, _BASE32_DIGITS)


def get_header_field(warc_header: Column, name: str) -> Column:
    """Return the value of a header field, or null if it is missing or empty."""
    return nullif(
        regexp_extract(
            warc_header.cast("string"), rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1
        ),
        lit(""),
    )


def _replace_header_field(warc_header: Column, name: str, value: Column) -> Column:
    escaped_value = regexp_replace(value, r"[\\$]", r"\\$0")
    return regexp_replace(
        warc_header, rf"(?i)(\n{name}:)[^\r\n]*", concat(lit("$1 "), escaped_value)
    )


def _record_id(*parts: Column) -> Column:
    """Build a deterministic, name-based UUID so that record ids are stable across task retries and reruns."""
    digest = md5(concat_ws(" ", *parts))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_response_records(
    pages: DataFrame, fetched_at: datetime = UNKNOWN_DATE
) -> DataFrame:
    """Build a response record for each (`page_id`, `url`, `html`) row, using the page id as its `position`.

    The payload is the full HTML in UTF-8, or empty if null. A null or empty URL becomes `about:blank`, and CR, LF
    and spaces in URLs are percent-encoded. Duplicate rows produce identical records, and a null `page_id` produces
    an empty Page-ID field. Other columns are ignored.
    """
    url = coalesce(nullif(col("url").cast("string"), lit("")), lit("about:blank"))
    for character in "\r\n ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    record_fields = pages.select(
        col("page_id").cast("long").alias("position"),
        url.alias("url"),
        payload.alias("payload"),
        payload_digest(payload).alias("sha1"),
        format_string(_HTTP_HEADER, octet_length(payload))
        .cast("binary")
        .alias("http_header"),
    )
    page_id = coalesce(col("position").cast("string"), lit(""))
    date = lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    record_id = _record_id(page_id, date, col("url"), col("sha1"))
    content_length = octet_length("http_header") + octet_length("payload")
    header = format_string(
        _RESPONSE_HEADER, record_id, date, "url", "sha1", page_id, content_length
    )
    return record_fields.select(
        "position", header.cast("binary").alias("warc_header"), "http_header", "payload"
    )


def build_revisit_header(
    warc_header: Column, http_header: Column, refers_to: Column, sequence_number: Column
) -> Column:
    """Convert a response header into the header of a revisit record, which has no payload and references `refers_to`.

    The revisit gets its own record id, derived from the response id and a `sequence_number` to distinguish duplicates.
    """
    header = regexp_replace(
        warc_header.cast("string"), r"(?i)\r?\nWARC-Block-Digest:[^\r\n]*", ""
    )
    replacements = {
        "WARC-Type": concat(
            lit(f"revisit\r\nWARC-Profile: {_REVISIT_PROFILE}\r\nWARC-Refers-To: "),
            refers_to,
        ),
        "WARC-Record-ID": _record_id(
            get_header_field(warc_header, "WARC-Record-ID"),
            sequence_number.cast("string"),
        ),
        "Content-Length": octet_length(http_header).cast("string"),
    }
    for name, value in replacements.items():
        header = _replace_header_field(header, name, value)
    return header.cast("binary")


def _write_files(
    uri: str, level: int, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (record.as_buffer() for batch in batches for record in batch["record"])
    for chunk in split_by_bytes(
        ((gzip.compress(record, level, mtime=0),) for record in records), file_bytes
    ):
        with new_file(uri, ".warc.gz") as (name, stream):
            stream.writelines(member for (member,) in chunk)
        yield pa.record_batch({"file": [f"{uri}/{name}"]})


def write_warc(
    records: DataFrame, location: str, level: int = 1, file_bytes: int = 256 << 20
) -> DataFrame:
    """Write records to files of about `file_bytes` at a new `location`, using gzip compression `level`.

    Returns the URI of each `file`. The same list is saved as the Parquet table `manifest`.
    """
    folder = Folder(records.sparkSession, location).create()
    serialised = records.select(
        concat(*RECORD_COLUMNS, lit(_BLANK_LINE)).alias("record")
    )
    manifest = serialised.mapInArrow(
        partial(_write_files, folder.uri, level, file_bytes), "file STRING"
    )
    manifest.write.parquet((folder / "manifest").location)
    return records.sparkSession.read.schema(manifest.schema).parquet(
        (folder / "manifest").location
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Yield (WARC header, HTTP header, payload) from an uncompressed stream. Malformed records raise ValueError."""
    for line in stream:
        if line.isspace():
            continue
        header_lines = [line]
        while line.strip():
            header_lines.append(line := stream.readline())
        header = b"".join(header_lines)
        length_match = _CONTENT_LENGTH.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"no WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError("the last WARC record is cut short")
        separator_index = (
            block.find(_BLANK_LINE) if _HTTP_CONTENT_TYPE.search(header) else -1
        )
        payload_start = (
            separator_index + len(_BLANK_LINE) if separator_index >= 0 else 0
        )
        yield header, block[:payload_start], block[payload_start:]


def to_record_batches(
    records: Iterable[tuple[bytes, bytes, bytes]],
) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches of about `CHUNK_BYTES` for a task to return to Spark."""
    for chunk in split_by_bytes(records, CHUNK_BYTES):
        yield pa.record_batch(
            [pa.array(values, pa.binary()) for values in zip(*chunk, strict=True)],
            RECORD_COLUMNS,
        )


def _read_file_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bytes, bytes, bytes]]:
    for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
        with open_file(uri) as file:
            stream = (
                pa.CompressedInputStream(file, "gzip") if uri.endswith(".gz") else file
            )
            yield from parse_records(io.BufferedReader(stream, CHUNK_BYTES))


def read_warc(files: DataFrame) -> DataFrame:
    """Read the records of each `file`, given as a full URI. Files are streamed, so they can be of any size."""
    repartitioned_files = repartition_across_cores(files.select("file"))
    return repartitioned_files.mapInArrow(
        lambda batches: to_record_batches(_read_file_records(batches)), RECORD_SCHEMA
    )


def list_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per response and revisit.

    Size and digest are computed from the payload. Revisits take them from the referenced response, whose
    page id is returned as `refers_to`. Only these metadata columns are shuffled.
    """
    header = col("warc_header")
    metadata = records.select(
        get_header_field(header, PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        payload_digest(col("payload")).alias("payload_digest"),
        get_header_field(header, "WARC-Type").alias("record_type"),
        get_header_field(header, "WARC-Record-ID").alias("record_id"),
        get_header_field(header, "WARC-Refers-To").alias("target"),
    )
    metadata = materialise(metadata)
    responses = metadata.filter("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS target", "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = metadata.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "target"
    )
    resolved_revisits = lookup_join(
        revisits, targets.dropDuplicates(["target"]), ["target"], "left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "record_id", "target"
    )
