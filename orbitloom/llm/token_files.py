"""Read and write a tokenised corpus as Simple-8b shards, sorted by ascending `doc_id`.

A corpus folder contains `shards/*.s8b` and a Parquet table `manifest` with each shard's `file`, `n_documents`,
`n_tokens` and `start` (its token offset in the corpus). The shard layout is little-endian:

    header     the 8 magic bytes S8BTOKS1, then the document, block, word and escape counts (uint64)
    documents  per document: doc_id (int64), doc_id validity flag (uint8), token count (uint32)
    offsets    per block, plus a final end entry: word offset and escape offset (uint64)
    words      uint64
    escapes    uint32
"""

import struct
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from orbitloom.llm import simple8b
from orbitloom.llm.arrays import lengths_to_bounds, from_binary, to_binary
from orbitloom.llm.frames import SharedModel, select_texts, with_cumulative_offsets
from orbitloom.llm.task_files import new_file, open_file
from orbitloom.llm.text import chunk_batches
from orbitloom.llm.tokenizing import TOKEN_ID_DTYPE, TextEncoder, load_tokenizer
from orbitloom.operators.skew import repartition_across_cores
from orbitloom.sources.folders import Folder
from orbitloom.sources.scratch import Steps

_MAGIC_BYTES = b"S8BTOKS1"
_HEADER_FORMAT = "<8s4Q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_WORD_DTYPE = np.dtype("<u8")

# Strings per tokenizer call. Batching amortises the call overhead, which exceeds the cost of encoding a word.
_ENCODE_BATCH_SIZE = 512


class Shard:
    """Random-access shard reader that reads any range of token ids without decoding the whole shard."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic, n_documents, n_blocks, n_words, n_escapes = struct.unpack(
            _HEADER_FORMAT, file.read_at(_HEADER_BYTES, 0)
        )
        offsets_at = _HEADER_BYTES + n_documents * _DOCUMENT_DTYPE.itemsize
        self._words_at = offsets_at + 2 * (n_blocks + 1) * _WORD_DTYPE.itemsize
        self._escapes_at = self._words_at + n_words * _WORD_DTYPE.itemsize
        if (
            magic != _MAGIC_BYTES
            or file.size() != self._escapes_at + n_escapes * TOKEN_ID_DTYPE.itemsize
        ):
            raise ValueError("not a complete token shard")
        self.documents = self._read(_HEADER_BYTES, _DOCUMENT_DTYPE, 0, n_documents)
        self._offsets = (
            self._read(offsets_at, _WORD_DTYPE, 0, 2 * (n_blocks + 1))
            .reshape(-1, 2)
            .tolist()
        )

    def _read(
        self, section_offset: int, dtype: np.dtype, start: int, stop: int
    ) -> np.ndarray:
        data = self._file.read_at(
            (stop - start) * dtype.itemsize, section_offset + start * dtype.itemsize
        )
        return np.frombuffer(data, dtype)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the shard's token ids in the position range [`start`, `stop`)."""
        block, offset_in_block = divmod(start, simple8b.BLOCK_IDS)
        words, escapes = zip(
            self._offsets[block],
            self._offsets[-(-stop // simple8b.BLOCK_IDS)],
            strict=True,
        )
        words = self._read(self._words_at, _WORD_DTYPE, *words)
        escapes = self._read(self._escapes_at, TOKEN_ID_DTYPE, *escapes)
        ids = simple8b.unpack(words, escapes)
        return ids[offset_in_block : offset_in_block + stop - start]


def _write_shard(stream: pa.NativeFile, documents: np.ndarray, ids: np.ndarray) -> None:
    packed = simple8b.pack(ids)
    sizes = (
        len(documents),
        len(packed.offsets) - 1,
        len(packed.words),
        len(packed.escapes),
    )
    stream.write(struct.pack(_HEADER_FORMAT, _MAGIC_BYTES, *sizes))
    for section in (
        documents,
        packed.offsets.astype(_WORD_DTYPE),
        packed.words.astype(_WORD_DTYPE),
        packed.escapes,
    ):
        stream.write(section.tobytes())


def _encode_strings(tokenizer: Tokenizer, strings: Sequence[str]) -> list[bytes]:
    encoded = []
    for batch in batched(strings, _ENCODE_BATCH_SIZE):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
        encoded.extend(
            to_binary(np.array(encoding.ids, TOKEN_ID_DTYPE), bounds).to_numpy(
                zero_copy_only=False
            )
        )
    return encoded


def _build_shards(
    encoder: TextEncoder,
    eos_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    documents, ids = [], []
    for batch in chunk_batches(batches):
        flat_ids, bounds = from_binary(encoder(batch["text"]), TOKEN_ID_DTYPE)
        columns = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_valid(),
            np.diff(bounds) + 1,
        )
        documents.append(np.rec.fromarrays(columns, _DOCUMENT_DTYPE))
        ids.append(np.insert(flat_ids, bounds[1:], eos_id))
        if sum(map(len, ids)) >= shard_tokens:
            yield np.concatenate(documents), np.concatenate(ids)
            documents, ids = [], []
    if documents:
        yield np.concatenate(documents), np.concatenate(ids)


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_path: Path | str,
    eos_id: int,
    shard_tokens: int = 4 << 20,
) -> None:
    """Encode each full `text` with the `tokenizers` library, append `eos_id`, and write shards to a new `location`.

    Texts are range-partitioned by `doc_id` in a single shuffle. A shard is closed at a document boundary once it has
    about `shard_tokens` tokens. A null or empty text encodes to just `eos_id`. Null `doc_id`s sort first, ties
    are ordered by text, and duplicate rows are kept. Other columns are ignored, and
    empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)
    folder = Folder(spark, location)
    shards_uri = (folder / "shards").create().uri
    encoder = SharedModel(
        spark, TextEncoder(tokenizer, partial(_encode_strings, tokenizer))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_index, (documents, ids) in enumerate(
            _build_shards(encoder.get(), eos_id, shard_tokens, batches)
        ):
            with new_file(
                shards_uri, ".s8b", prefix=f"{partition_id:07d}-{shard_index:07d}-"
            ) as (name, stream):
                _write_shard(stream, documents, ids)
            entry = {
                "lot": partition_id,
                "file": name,
                "n_documents": len(documents),
                "n_tokens": len(ids),
            }
            yield pa.RecordBatch.from_pylist([entry])

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    with Steps(spark) as steps:
        entries = sorted_docs.mapInArrow(
            write_partition,
            "lot BIGINT, file STRING, n_documents BIGINT, n_tokens BIGINT",
        )
        shards = steps.materialise(entries)
        manifest = with_cumulative_offsets(
            shards, col("n_tokens"), ["file"]
        ).withColumnRenamed("offset", "start")
        manifest.drop("lot").write.parquet((folder / "manifest").location)


def _read_shards(
    shards_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(f"{shards_uri}/{entry['file']}") as file:
            shard = Shard(file)
            bounds = lengths_to_bounds(shard.documents["n_tokens"])
            ids = to_binary(shard.ids(0, int(bounds[-1])), bounds)
        doc_ids = pa.array(
            shard.documents["doc_id"].copy(), mask=~shard.documents["has_id"]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": entry["start"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": ids,
            }
        )


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (token offset in the corpus), `n_tokens` and `ids` (see `tokenizing`)."""
    folder = Folder(spark, location)
    manifest = spark.read.schema("file STRING, start BIGINT").parquet(
        (folder / "manifest").location
    )
    read_partition = partial(_read_shards, (folder / "shards").uri)
    return repartition_across_cores(manifest).mapInArrow(
        read_partition, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )
