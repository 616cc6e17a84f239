"""Language-independent document statistics, used as features by the quality classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orbitloom.llm.arrays import lengths_to_bounds, get_parent_indices
from orbitloom.llm.text import Words

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_words",
    "capital_words",
    "plain_words",
    "sentence_ends",
    "words_with_digits",
    "words_with_symbols",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_phrases",
)

_SHORT_WORD_CHARS = 3
_NGRAM_SIZE = 3
_SENTENCE_MARKS = ".!?。"
_PUNCTUATION = f"{_SENTENCE_MARKS},;:'\"()"
_SYMBOL_PATTERN = r"[#$%&*+<=>@\\^_`{|}~]"


def _compute_word_features(words: pa.Array) -> dict[str, pa.Array]:
    return {
        "short_words": pc.less_equal(pc.utf8_length(words), _SHORT_WORD_CHARS),
        "capital_words": pc.utf8_is_upper(words),
        "plain_words": pc.utf8_is_alpha(pc.utf8_trim(words, _PUNCTUATION)),
        "sentence_ends": pc.not_equal(pc.utf8_rtrim(words, _SENTENCE_MARKS), words),
        "words_with_digits": pc.match_substring_regex(words, "[0-9]"),
        "words_with_symbols": pc.match_substring_regex(words, _SYMBOL_PATTERN),
    }


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTIC_NAMES` (logs and word ratios) per full text. Texts without words get zeros."""
    words = Words.of(texts)
    n_words = np.diff(words.bounds)
    doc_indices = get_parent_indices(words.bounds)
    inv_n_words = 1 / np.maximum(n_words, 1)

    def mean(word_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_bounds(word_values)[words.bounds]) * inv_n_words

    def gather(vocab_values: pa.Array) -> np.ndarray:
        return vocab_values.to_numpy(zero_copy_only=False)[words.codes]

    doc_word_keys = doc_indices * len(words.distinct) + words.codes
    unique_keys, counts = np.unique(doc_word_keys, return_counts=True)
    key_doc_indices = unique_keys // max(len(words.distinct), 1)
    max_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_counts, key_doc_indices, counts)
    n_lines = pc.count_substring(texts, "\n").fill_null(0).to_numpy() + 1
    n_distinct_ngrams = np.diff(words.shingles(_NGRAM_SIZE)[1])

    stats = {
        name: mean(gather(feature))
        for name, feature in _compute_word_features(words.distinct).items()
    } | {
        "log_words": np.log1p(n_words),
        "log_word_length": np.log1p(mean(gather(pc.utf8_length(words.distinct)))),
        "log_words_per_line": np.log1p(n_words / n_lines),
        "distinct_words": np.bincount(key_doc_indices, minlength=len(texts))
        * inv_n_words,
        "commonest_word": max_counts * inv_n_words,
        "doubled_words": mean(np.diff(doc_word_keys, prepend=-1) == 0),
        "distinct_phrases": n_distinct_ngrams
        / np.maximum(n_words - _NGRAM_SIZE + 1, 1),
    }
    return np.column_stack([stats[name] for name in STATISTIC_NAMES])
