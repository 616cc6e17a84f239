"""Convert batches of text to token ids, encoding each distinct word only once.

Token ids are serialised as BINARY: little-endian unsigned 32-bit integers, readable with `numpy.frombuffer`.
"""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orbitloom.llm.arrays import from_binary, to_binary
from orbitloom.llm.text import Words

TOKEN_ID_DTYPE = np.dtype("<u4")

# Limits each worker's token id cache to about 100 MB. No eviction is needed because frequent words appear early.
_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 32

# A plain word: Latin letters that need no normalisation, optionally followed by a full stop or comma.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"

# Used to detect whether a tokenizer is sensitive to whitespace, or to the case and punctuation of plain words.
_PROBE_TEXT = " To\tDAY,\n1\v2\f.\r.  it 's Été. Mr. etc., I, "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: Path | str) -> Tokenizer:
    """Load a `tokenizers` file on the driver, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and insert a space before punctuation in plain words. Other words are unchanged."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ".", " ."), ",", " ,"
    )
    return pc.if_else(
        pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), normalized, words
    )


def _encodings_match(tokenizer: Tokenizer, text: str, words: Sequence[str]) -> bool:
    text_ids, *ids_per_word = (
        tokenizer.encode(string, add_special_tokens=False).ids
        for string in (text, *words)
    )
    return text_ids == [token_id for ids in ids_per_word for token_id in ids]


def _concat_word_token_ids(words: Words, ids_per_distinct_word: pa.Array) -> pa.Array:
    ids, word_bounds = from_binary(
        ids_per_distinct_word.take(words.codes), TOKEN_ID_DTYPE
    )
    return to_binary(ids, word_bounds[words.bounds])


class TextEncoder:
    """Batch text encoder that wraps `encode`, a function mapping strings to their token ids.

    If the tokenizer discards whitespace, tokens never span words, so a text's ids are its words' ids concatenated.
    In that case `encode` receives only uncached words, normalised first if that does not change
    the tokenizer's output. Otherwise it receives the full texts.
    """

    def __init__(
        self, tokenizer: Tokenizer, encode: Callable[[Sequence[str]], Sequence[bytes]]
    ):
        normalized_probe = " ".join(
            _normalize_words(pa.array(_PROBE_TEXT.split())).to_pylist()
        )
        self._by_word = _encodings_match(tokenizer, _PROBE_TEXT, _PROBE_TEXT.split())
        self._by_plain_form = _encodings_match(
            tokenizer, _PROBE_TEXT, normalized_probe.split()
        )
        self._encode = encode
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Null texts are treated as empty."""
        if not self._by_word:
            return pa.array(self._encode(texts.fill_null("").to_pylist()), pa.binary())
        words = Words.of(texts)
        pretokens = Words.of(
            _normalize_words(words.distinct) if self._by_plain_form else words.distinct
        )
        return _concat_word_token_ids(
            words,
            _concat_word_token_ids(pretokens, self._ids_of_words(pretokens.distinct)),
        )

    def _ids_of_words(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, words))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        for index, encoded in zip(
            cache_misses,
            self._encode([words[index] for index in cache_misses]),
            strict=True,
        ):
            ids[index] = encoded
        for index in cache_misses[: _MAX_CACHED_WORDS - len(self._known)]:
            if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[words[index]] = ids[index]
        return pa.array(ids, pa.binary())
