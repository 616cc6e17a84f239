"""BPE encoding and decoding of documents with a compiled automaton. Both are map-only and require no shuffle."""

import json
import re
from collections.abc import Iterator, Sequence
from pathlib import Path
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from orbitloom.llm.arrays import from_binary
from orbitloom.llm.automaton import MergeAutomaton
from orbitloom.llm.frames import SharedModel, select_texts
from orbitloom.llm.text import chunk_batches
from orbitloom.llm.tokenizing import TOKEN_ID_DTYPE, TextEncoder, load_tokenizer

# BPE model and added-token options that the automaton doesn't support.
_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def _check_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    token_options = (
        (*_ADDED_TOKEN_OPTIONS, "normalized")
        if config["normalizer"]
        else _ADDED_TOKEN_OPTIONS
    )
    unsupported = [name for name in _MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name for name in token_options if any(token[name] for token in added_tokens)
    ]
    if model["type"] != "BPE" or unsupported:
        raise ValueError(
            f"only plain BPE is supported, not {model['type']} with {unsupported}"
        )


class Codec:
    """Executor-side encoder and decoder. The tokenizer splits text into words and the automaton applies the merges."""

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        _check_supported(config)
        model = config["model"]
        self._automaton = MergeAutomaton(
            model["vocab"], model["merges"], model["end_of_word_suffix"] or ""
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        max_id = max(tokenizer.get_vocab().values())
        self._labels = pa.array(
            [tokenizer.id_to_token(token) for token in range(max_id + 1)], pa.string()
        )
        self.encode = TextEncoder(tokenizer, self._encode_strings)

    def _words(self, text: str) -> list[str]:
        text = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        return (
            [word for word, _ in self._splitter.pre_tokenize_str(text)]
            if self._splitter is not None
            else [text]
        )

    def _encode_strings(self, strings: Sequence[str]) -> list[bytes]:
        word_cache: dict[str, list[int]] = {}
        encoded = []
        for string in strings:
            ids = []
            for part in self._added_pattern.split(string):
                if part in self._added:
                    ids.append(self._added[part])
                    continue
                for word in self._words(part):
                    if word not in word_cache:
                        word_cache[word] = self._automaton.encode(word)
                    ids += word_cache[word]
            encoded.append(pack(f"<{len(ids)}I", *ids))
        return encoded

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row's token ids with the tokenizer's decoder, or join the tokens with spaces if it has none."""
        flat, bounds = from_binary(ids, TOKEN_ID_DTYPE)
        tokens = pa.LargeListArray.from_arrays(bounds, self._labels.take(flat))
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [self._decoder.decode(row) for row in tokens.to_pylist()], pa.string()
        )


class BytePairEncoding:
    """A `tokenizers` BPE model, compiled once and broadcast. The broadcast size depends only on the vocabulary.

    Output matches `tokenizers` when special tokens are neither added nor skipped. Each input row produces one
    output row, including duplicates and rows with a null `doc_id`. Texts and words are never truncated, and null
    `text` or `ids` values are treated as empty. Other columns are ignored, and empty input produces empty output.
    See `tokenizing` for the format of `ids`.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: Path | str):
        self._codec = SharedModel(spark, Codec(load_tokenizer(tokenizer_path)))

    def encode(self, docs: DataFrame, with_decoded: bool = False) -> DataFrame:
        """Encode `text` and return `doc_id` and `ids`. `with_decoded` adds a `decoded` column in the same pass."""
        shared_codec = self._codec

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codec = shared_codec.get()
            for batch in chunk_batches(batches):
                encoded = pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}
                )
                yield (
                    encoded.append_column("decoded", codec.decode(encoded["ids"]))
                    if with_decoded
                    else encoded
                )

        schema = "doc_id BIGINT, ids BINARY"
        return select_texts(docs).mapInArrow(
            encode, f"{schema}, decoded STRING" if with_decoded else schema
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode `ids` and return `doc_id` and `decoded`. Out-of-vocabulary ids raise an error."""
        shared_codec = self._codec

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chunk_batches(batches, "ids"):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "decoded": shared_codec.get().decode(batch["ids"]),
                    }
                )

        return encoded.selectExpr("bigint(doc_id) AS doc_id", "ids").mapInArrow(
            decode, "doc_id BIGINT, decoded STRING"
        )
