"""Decompress Unix compress (`.Z`) and gzip archives. Spark has no `.Z` codec, so tasks decompress in Python."""

import gzip
import math
import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import substring, when

from orbitloom.functions.names import ARCHIVE_SUFFIX, unpacked_name
from orbitloom.schemas import BINARY, BOOLEAN, LONG, STRING, TIMESTAMP, build_schema

UNPACKED_SCHEMA = build_schema(
    archive_id=LONG,
    source_path=STRING,
    arrived_at=TIMESTAMP,
    name=STRING,
    codec=STRING,
    readable=BOOLEAN,
    data=BINARY,
)

COMPRESS_MAGIC = b"\x1f\x9d"
GZIP_MAGIC = b"\x1f\x8b"

# Unix compress format: flags in the third byte, followed by LZW codes of 9 to 16 bits.
_MAX_WIDTH_MASK = 0x1F
_BLOCK_MODE_FLAG = 0x80
_CODE_WIDTHS = range(9, 17)
_CLEAR_CODE = 256
_ALPHABET = [bytes([value]) for value in range(256)]

# Flush decompressed files to Spark once this many bytes are buffered.
_BATCH_BYTES = 32 << 20


def _unpack_codes(data: bytes, width: int) -> list[int]:
    bits = np.unpackbits(
        np.frombuffer(data, np.uint8),
        count=len(data) * 8 // width * width,
        bitorder="little",
    )
    return (bits.reshape(-1, width) @ (1 << np.arange(width))).tolist()


def _read_code_segments(
    body: bytes, max_width: int, block_mode: bool
) -> Iterator[list[int]]:
    """Yield the LZW codes of a stream in segments, split at each dictionary reset.

    The code width grows by one bit whenever the dictionary doubles. Codes are packed in groups of eight;
    after a clear code or a width change, the rest of the group is padding.
    """
    offset, width, segment = 0, _CODE_WIDTHS.start, []
    while offset < len(body):
        # Without block mode no clear code is reserved, so the initial width fits one more dictionary entry.
        count = (1 << width - 1) + (width == _CODE_WIDTHS.start and not block_mode)
        codes = _unpack_codes(
            body[offset : offset + math.ceil(count / 8) * width], width
        )[:count]
        if block_mode and _CLEAR_CODE in codes:
            count = codes.index(_CLEAR_CODE)
            yield segment + codes[:count]
            offset = offset + (count // 8 + 1) * width
            width = _CODE_WIDTHS.start
            segment = []
        else:
            segment += codes
            offset = offset + math.ceil(count / 8) * width
            width = min(width + 1, max_width)
    yield segment


def _decode_lzw_codes(codes: list[int], capacity: int, block_mode: bool) -> bytes:
    """Decode one segment of LZW codes.

    Until the dictionary is full, each code adds an entry: the previous phrase plus the current phrase's first byte.
    """
    phrases = _ALPHABET + [b""] * block_mode
    for prev_code, code in pairwise(codes[: capacity - len(phrases) + 1]):
        phrases.append(
            phrases[prev_code]
            + phrases[prev_code if code == len(phrases) else code][:1]
        )
    return b"".join([phrases[code] for code in codes])


def uncompress(packed: bytes) -> bytes:
    """Decode a Unix compress stream. The format has no end marker, so truncated input yields partial output."""
    if len(packed) < 3 or packed[2] & _MAX_WIDTH_MASK not in _CODE_WIDTHS:
        raise ValueError("bad compress header")
    max_width = packed[2] & _MAX_WIDTH_MASK
    block_mode = bool(packed[2] & _BLOCK_MODE_FLAG)
    body = packed[3:]
    if _unpack_codes(body[:2], _CODE_WIDTHS.start) == [_CLEAR_CODE]:
        raise ValueError("compress stream starts without a byte")
    # Even a dictionary limited to 9 bits switches to 10-bit codes once it is full.
    segments = _read_code_segments(body, max(max_width, 10), block_mode)
    try:
        return b"".join(
            _decode_lzw_codes(codes, 1 << max_width, block_mode) for codes in segments
        )
    except IndexError:
        raise ValueError("compress code before its definition") from None


def decompress(packed: bytes | None) -> bytes | None:
    """Decompress an archive, detecting the codec from its magic bytes. Return None if it is unreadable."""
    decode = {COMPRESS_MAGIC: uncompress, GZIP_MAGIC: gzip.decompress}.get(
        (packed or b"")[:2]
    )
    try:
        return decode(packed) if decode else None
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
        return None


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata = batch.drop_columns("packed")
        readable, data, buffered_bytes = [], [], 0
        for rows_read, value in enumerate(batch["packed"], start=1):
            compressed = value.as_py()
            decompressed = decompress(compressed)
            readable.append(decompressed is not None)
            data.append(compressed if decompressed is None else decompressed)
            buffered_bytes += len(data[-1] or b"")
            if buffered_bytes >= _BATCH_BYTES or rows_read == batch.num_rows:
                output = metadata.slice(rows_read - len(data), len(data)).append_column(
                    "readable", pa.array(readable)
                )
                yield output.append_column("data", pa.array(data, pa.binary()))
                readable, data, buffered_bytes = [], [], 0


def unpack(
    archives: DataFrame, suffixes: Sequence[str] = (ARCHIVE_SUFFIX,)
) -> DataFrame:
    """Decompress archives on the executors. A corrupt archive never fails a task.

    Returns `archive_id`, `source_path`, `arrived_at`, `name` (of the decompressed file), `codec`, `readable` and
    `data` (the decompressed bytes, or the original bytes if the archive is unreadable).
    """
    magic = substring("packed", 1, 2)
    codec = when(magic == COMPRESS_MAGIC, "compress").when(magic == GZIP_MAGIC, "gzip")
    name = unpacked_name("source_path", suffixes).alias("name")
    with_metadata = archives.select(
        "archive_id", "source_path", "arrived_at", name, codec.alias("codec"), "packed"
    )
    return with_metadata.mapInArrow(_unpack_batches, UNPACKED_SCHEMA)
