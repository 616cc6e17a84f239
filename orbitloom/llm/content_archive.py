"""A content-addressed archive of WARC records that deduplicates payloads by SHA-256.

    headers/   Parquet: each record's raw header bytes and payload `digest`
    packs/     files of Zstandard frames, one frame per distinct payload
    index/     Parquet: the `pack`, `offset` and `length` of each digest's frame

Records are reconstructed by joining headers to the index, then reading the frames in file order.
Joins therefore shuffle only headers, and even a heavily duplicated payload is read only once per task.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
)

from orbitloom.llm.frames import join_by_size
from orbitloom.llm.task_files import split_by_bytes, new_file, open_file
from orbitloom.llm.warc import (
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    get_header_field,
    to_record_batches,
    build_revisit_header,
)
from orbitloom.operators.skew import lookup_join
from orbitloom.sources.folders import Folder
from orbitloom.sources.scratch import Steps

_HEADERS = "entry BIGINT, position BIGINT, warc_header BINARY, http_header BINARY, digest BINARY, payload_bytes INT"
_INDEX = "digest BINARY, pack STRING, offset BIGINT, length BIGINT"


def strong_digest(payload: str) -> Column:
    """Return the binary SHA-256 digest of a payload column, used as its content address."""
    return unhex(sha2(payload, 256))


def _write_packs(
    packs_uri: str, pack_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor().compress
    rows = chain.from_iterable(
        zip(batch["digest"].to_pylist(), batch["payload"], strict=True)
        for batch in batches
    )
    frames = ((digest, compress(payload.as_buffer())) for digest, payload in rows)
    for pack_frames in split_by_bytes(frames, pack_bytes):
        entries = []
        with new_file(packs_uri, ".zst") as (name, stream):
            for digest, frame in pack_frames:
                entries.append(
                    {
                        "digest": digest,
                        "pack": name,
                        "offset": stream.tell(),
                        "length": stream.write(frame),
                    }
                )
        yield pa.RecordBatch.from_pylist(entries)


def _fetch_records(
    packs_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Reconstruct records from headers and frame locations, verifying each payload against its digest."""
    decompress = zstandard.ZstdDecompressor().decompress
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for pack, pack_rows in groupby(rows, itemgetter("pack")):
        if pack is None:
            raise ValueError("the archive's index lacks a payload")
        with open_file(f"{packs_uri}/{pack}") as file:
            for (length, offset, digest), frame_rows in groupby(
                pack_rows, itemgetter("length", "offset", "digest")
            ):
                payload = decompress(file.read_at(length, offset))
                if hashlib.sha256(payload).digest() != digest:
                    raise ValueError(
                        f"the payload at byte {offset} of {pack} doesn't match its digest"
                    )
                yield from (
                    (row["warc_header"], row["http_header"], payload)
                    for row in frame_rows
                )


class ContentArchive:
    """Reads and writes a content-addressed archive at `location` on shared storage."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    def headers(self) -> DataFrame:
        """Return one header row per stored record. `entry` is a unique id that distinguishes duplicates."""
        return self._spark.read.schema(_HEADERS).parquet(
            (self._folder / "headers").location
        )

    def index(self) -> DataFrame:
        """Return one index row per distinct payload."""
        return self._spark.read.schema(_INDEX).parquet(
            (self._folder / "index").location
        )

    def store(self, records: DataFrame, pack_bytes: int = 64 << 20) -> "ContentArchive":
        """Write `records` (see `warc`) to a new archive. The BIGINT `position` column defines their order.

        The input is scanned twice. Payloads that share a digest are compared byte by byte, and a mismatch raises
        an error. Duplicate records are preserved, payloads may have any length, and null headers or payloads are
        treated as empty. Other columns are ignored, and empty input produces an empty archive.
        """
        records = records.select(
            "position",
            *(coalesce(name, lit(b"")).alias(name) for name in RECORD_COLUMNS),
        )
        hashed = records.withColumn("digest", strong_digest("payload"))
        metadata = hashed.withColumn("payload_bytes", octet_length("payload")).drop(
            "payload"
        )
        headers = metadata.withColumn("entry", monotonically_increasing_id())
        headers.write.parquet((self._folder / "headers").location, compression="zstd")

        with Steps(self._spark) as steps:
            dup_digests = steps.materialise(
                self.headers()
                .groupBy("digest")
                .count()
                .filter("count > 1")
                .select("digest")
            )
            payloads = hashed.select("digest", "payload")
            if not dup_digests.isEmpty():
                unique, dups = (
                    join_by_size(payloads, dup_digests, "digest", how, 64)
                    for how in ("left_anti", "left_semi")
                )
                payloads = unique.union(dups.distinct())
            write_packs = partial(
                _write_packs, (self._folder / "packs").create().uri, pack_bytes
            )
            payloads.mapInArrow(write_packs, _INDEX).write.parquet(
                (self._folder / "index").location
            )
            if self.index().join(dup_digests, "digest").count() != dup_digests.count():
                raise ValueError(
                    "different payloads have the same digest, or the records changed while being read"
                )
        return self

    def _with_payloads(self, headers: DataFrame) -> DataFrame:
        headers = headers.select("entry", "warc_header", "http_header", "digest")
        joined = lookup_join(headers, self.index(), ["digest"], "left")
        # Size partitions by pack count, since the header rows are much smaller than the payloads they reference.
        n_tasks = max(
            self._spark.sparkContext.defaultParallelism,
            self.index().select("pack").distinct().count(),
        )
        ordered = joined.repartitionByRange(
            n_tasks, "pack", "offset", "entry"
        ).sortWithinPartitions("pack", "offset")
        packs_uri = (self._folder / "packs").uri
        return ordered.mapInArrow(
            lambda batches: to_record_batches(_fetch_records(packs_uri, batches)),
            RECORD_SCHEMA,
        )

    def records(self) -> DataFrame:
        """Return all records, byte for byte as they were stored."""
        return self._with_payloads(self.headers())

    def deduplicated(self, min_payload_bytes: int = 0) -> DataFrame:
        """Return all records, replacing responses that have duplicate payloads with WARC revisit records.

        Only payloads of at least `min_payload_bytes` are deduplicated. The response with the smallest `position`
        (nulls last, ties broken arbitrarily) is kept, and the revisits refer to it. Responses without a record id
        are left unchanged.
        """
        header = col("warc_header")
        record_id = get_header_field(header, "WARC-Record-ID")
        is_response = (
            get_header_field(header, "WARC-Type").eqNullSafe("response")
            & record_id.isNotNull()
        )
        headers = self.headers().withColumn(
            "eligible", is_response & (col("payload_bytes") >= min_payload_bytes)
        )
        rank = struct(
            isnull("position").alias("last"),
            "position",
            "entry",
            record_id.alias("record_id"),
        )
        groups = (
            headers.filter("eligible")
            .groupBy("digest")
            .agg(F.min(rank).alias("first"), count("*").alias("size"))
        )
        ranked = lookup_join(headers, groups.filter("size > 1"), ["digest"], "left")
        is_revisit = (
            col("eligible")
            & col("first").isNotNull()
            & (col("entry") != col("first.entry"))
        )
        revisit_header = build_revisit_header(
            header, col("http_header"), col("first.record_id"), col("entry")
        )
        revisits = (
            ranked.filter(is_revisit)
            .select(revisit_header, "http_header", lit(b""))
            .toDF(*RECORD_COLUMNS)
        )
        return self._with_payloads(ranked.filter(~is_revisit)).unionByName(revisits)
