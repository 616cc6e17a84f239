"""Test decompression of Unix compress (LZW) and gzip archives."""

import gzip
import hashlib
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orbitloom.queries.ingest import unpack_archives
from orbitloom.schemas import INCOMING_ARCHIVES_SCHEMA
from orbitloom.sources.archives import decompress, unpack
from tests import samples
from tests.expected import decompress_with_system_gzip
from tests.support import assert_rows, create_df, read_rows


@settings(deadline=None, database=None)
@given(st.binary(max_size=2000) | st.text("ab", max_size=2000).map(str.encode))
def test_lzw_round_trip(data):
    assert decompress(samples.compress(data)) == data


@pytest.mark.parametrize("clear_when_full", [False, True])
@pytest.mark.parametrize("max_bits", [10, 13, 16])
def test_decompress_matches_system_gzip_with_full_and_cleared_code_tables(
    max_bits, clear_when_full
):
    data = Random(max_bits).randbytes(200_000).hex().encode()
    compressed = samples.compress(data, max_bits, clear_when_full)
    assert decompress(compressed) == decompress_with_system_gzip(compressed) == data


def test_decompress_matches_system_gzip_on_corrupted_streams():
    rng = Random(5)
    compressed = samples.compress(
        samples.observations(*range(0, 3000, 30)).encode(), 10, True
    )
    for _ in range(200):
        corrupted = bytearray(compressed[: rng.choice([4, 40, 290, len(compressed)])])
        corrupted[2] = rng.choice([0x8A, 0x8A, 0x89, 0x90, 0x0A])
        corrupted[rng.randrange(3, len(corrupted))] = rng.randrange(256)
        assert decompress(bytes(corrupted)) == decompress_with_system_gzip(corrupted)


def test_truncated_lzw_stream_returns_partial_output():
    data = samples.observations(*range(0, 9000, 30)).encode()
    compressed = samples.compress(data)
    prefixes = [
        decompress(compressed[:length]) for length in range(3, len(compressed), 97)
    ]
    assert all(data.startswith(prefix) for prefix in prefixes)
    assert [len(prefix) for prefix in prefixes] == sorted(
        {len(prefix) for prefix in prefixes}
    )


# Intentionally corrupted streams.
CORRUPT_ARCHIVES = {
    "null": None,
    "empty": b"",
    "error page": b"<html>not found</html>",
    "no flags": b"\x1f\x9d",
    "codes too wide": b"\x1f\x9d\x91abc",
    "undefined code": b"\x1f\x9d\x90\xff\xff\xff",
    "cut gzip": gzip.compress(b"some text")[:-1],
    "wrong checksum": gzip.compress(b"some text")[:-8]
    + bytes(4)
    + (9).to_bytes(4, "little"),
}


@pytest.mark.parametrize("damage", CORRUPT_ARCHIVES)
def test_decompress_returns_none_for_corrupt_archives(damage):
    assert decompress(CORRUPT_ARCHIVES[damage]) is None


@settings(deadline=None, database=None)
@given(
    st.sampled_from([b"\x1f\x9d\x90", b"\x1f\x9d\x09", b"\x1f\x8b\x08\x00"]),
    st.binary(max_size=500),
)
def test_decompress_does_not_raise_on_arbitrary_bytes(header, body):
    assert isinstance(decompress(header + body), bytes | None)


@pytest.mark.parametrize("dataset", ["generated", "awkward", "empty"])
def test_unpack_archives_matches_system_gzip(spark, datasets, dataset):
    expected = []
    for archive_id, path, _, compressed in read_rows(
        datasets[dataset], "incoming_archives"
    ):
        data = decompress_with_system_gzip(compressed)
        codec = {b"\x1f\x9d": "compress", b"\x1f\x8b": "gzip"}.get(
            (compressed or b"")[:2]
        )
        metadata = (
            (False, None, None)
            if data is None
            else (True, len(data), hashlib.sha256(data).hexdigest())
        )
        expected.append(
            (archive_id, path.rpartition("/")[2].removesuffix(".Z"), codec, *metadata)
        )
    assert_rows(unpack_archives(spark, datasets[dataset]), expected)


def test_large_payloads_map_to_correct_archive_ids(spark):
    sizes = [20 << 20, 5, 21 << 20, 0, 7]
    archives = samples.deliveries(("a.Z", gzip.compress(bytes(size))) for size in sizes)
    unpacked_df = unpack(create_df(spark, archives, INCOMING_ARCHIVES_SCHEMA))
    assert_rows(
        unpacked_df.selectExpr("archive_id", "length(data)"), enumerate(sizes, start=1)
    )
