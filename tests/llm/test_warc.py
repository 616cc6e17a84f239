import base64
import gzip
import hashlib
import io
import re

import pytest
import zstandard
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, substring

from orbitloom.llm import content_archive, warc
from orbitloom.llm.content_archive import ContentArchive
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import assert_rows, create_df, table_to_rows

# Synthetic pages, some of which inject WARC syntax into the URL or payload.
PAGES = [
    (9, "https://a.example/é", "<p>shared</p>"),
    (4, "https://b.example/$1\\ x\r\nWARC-Type: revisit", "<p>shared</p>"),
    (4, "https://b.example/$1\\ x\r\nWARC-Type: revisit", "<p>shared</p>"),
    (None, "https://c.example/", "<p>shared</p>"),
    (2, None, None),
    (3, "", ""),
    (5, "https://d.example/%s", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n漢"),
    (6, "https://e.example/", generate_prose(1, 400_000)),
]


def make_warc_records(spark, pages=PAGES):
    return warc.build_response_records(
        with_conflicting_columns(
            create_df(spark, pages, "page_id BIGINT, url STRING, html STRING")
        )
    )


def make_expected_index_row(page_id, html, refers_to=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "response" if refers_to is None else "revisit",
        refers_to,
    )


@pytest.fixture(scope="module")
def archive(shuffling, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("crawl") / "an archive")
    return ContentArchive(shuffling, location).store(
        make_warc_records(shuffling), pack_bytes=100
    )


def test_archive_deduplicates_payloads_and_round_trips_records(shuffling, archive):
    assert archive.index().count() == 4
    assert_rows(
        archive.records(),
        table_to_rows(make_warc_records(shuffling).select(*warc.RECORD_COLUMNS)),
    )


@pytest.mark.parametrize(("min_payload_bytes", "empty_refers_to"), [(0, 2), (1, None)])
def test_duplicates_become_revisit_records_referencing_first_occurrence(
    archive, tmp_path, min_payload_bytes, empty_refers_to
):
    files_df = warc.write_warc(
        archive.deduplicated(min_payload_bytes),
        str(tmp_path / "export"),
        file_bytes=500,
    )
    refers_to = [4, None, 4, 4, None, empty_refers_to, None, None]
    expected = [
        make_expected_index_row(page_id, html, original_id)
        for (page_id, _, html), original_id in zip(PAGES, refers_to, strict=True)
    ]
    assert_rows(warc.list_pages(warc.read_warc(files_df)), expected)

    # Parse the files manually to validate them independently of the library's reader.
    remaining = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "export").glob("*.warc.gz")
    )
    record_ids = set()
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert (
            version == "WARC/1.1"
            and len(fields) == len(lines)
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        assert (
            ("WARC-Profile" in fields)
            == ("WARC-Refers-To" in fields)
            == (fields["WARC-Type"] == "revisit")
        )
        assert fields["WARC-Payload-Digest"].removeprefix("sha1:") in {
            row[2] for row in expected
        }
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
        remaining = remaining[length + 4 :]
        record_ids = record_ids | {fields["WARC-Record-ID"]}
    assert len(record_ids) == len(PAGES)


def test_preserves_raw_headers_of_third_party_warc_file(spark, tmp_path):
    originals = [
        b"WARC/1.0\r\nwarc-type:  warcinfo\r\nX-Odd: \xff\r\n folded\r\ncontent-length: 5\r\n\r\nhello",
        b"WARC/1.0\r\nContent-Type: application/http\r\nContent-Length: 24\r\n\r\nHTTP/1.0 200 OK\r\n\r\nhello",
    ]
    (tmp_path / "foreign.warc").write_bytes(
        b"".join(record + b"\r\n\r\n" for record in originals)
    )
    records_df = warc.read_warc(
        create_df(spark, [(f"file:{tmp_path}/foreign.warc",)], "file STRING")
    )
    stored_archive = ContentArchive(spark, str(tmp_path / "archive")).store(
        records_df.withColumn("position", lit(0))
    )
    assert stored_archive.index().count() == 1
    assert sorted(
        b"".join(parts) for parts in table_to_rows(stored_archive.deduplicated())
    ) == sorted(originals)


@pytest.mark.parametrize(
    "damaged",
    [b"<html>\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut", b"WARC/1.1\r\nA"],
)
def test_malformed_record_raises(damaged):
    with pytest.raises(ValueError, match="WARC"):
        list(warc.parse_records(io.BytesIO(damaged)))


def test_tampered_payload_fails_digest_verification(spark, tmp_path):
    stored_archive = ContentArchive(spark, str(tmp_path)).store(
        make_warc_records(spark, [(1, "u", "honest")])
    )
    (pack_file,) = (tmp_path / "packs").iterdir()
    pack_file.write_bytes(zstandard.compress(b"forged"))
    with pytest.raises(PySparkException, match="match its digest"):
        stored_archive.records().collect()


def test_digest_collision_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        content_archive, "strong_digest", lambda payload: substring(payload, 1, 1)
    )
    with pytest.raises(ValueError, match="same digest"):
        ContentArchive(spark, str(tmp_path)).store(
            make_warc_records(spark, [(1, "u", "ab"), (2, "u", "ac")])
        )
