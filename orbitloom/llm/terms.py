"""Term extraction and TF-IDF vectors. A term is a lowercased sequence of Unicode letters, marks and digits."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitloom.llm.arrays import lengths_to_bounds, get_parent_indices, ranges
from orbitloom.llm.block_max import SparseRows
from orbitloom.llm.frames import select_texts
from orbitloom.llm.text import Words, chunk_batches

_TERM_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
_COMMON_PUNCTUATION = ".,;:!?"


def _split_into_terms(words: pa.Array) -> pa.ListArray:
    """Split each word into terms, possibly with empty strings. The slow regex runs only on non-alphabetic words."""
    trimmed = pc.ascii_rtrim(pc.utf8_lower(words), _COMMON_PUNCTUATION)
    needs_regex = pc.invert(pc.utf8_is_alpha(trimmed))
    spaced = pc.replace_substring_regex(
        trimmed.filter(needs_regex), _TERM_SEPARATOR_PATTERN, " "
    )
    return pc.split_pattern(pc.replace_with_mask(trimmed, needs_regex, spaced), " ")


def count_terms(
    words: Words, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, SparseRows]:
    """Return the vocabulary (by default, all terms found) and the sparse term counts of each text."""
    terms = _split_into_terms(words.distinct)
    if vocabulary is None:
        unique_terms = terms.flatten().unique()
        vocabulary = unique_terms.filter(pc.not_equal(unique_terms, ""))
    term_ids = pc.index_in(terms.flatten(), vocabulary).fill_null(-1).to_numpy()
    known_ids = term_ids[term_ids >= 0]
    word_bounds = lengths_to_bounds(term_ids >= 0)[terms.offsets.to_numpy()]

    terms_per_word = np.diff(word_bounds)[words.codes]
    match_indices = np.flatnonzero(terms_per_word)
    occurrences = known_ids[
        ranges(word_bounds[words.codes[match_indices]], terms_per_word[match_indices])
    ]
    text_indices = np.repeat(
        get_parent_indices(words.bounds)[match_indices], terms_per_word[match_indices]
    )
    pair_keys, counts = np.unique(
        text_indices * len(vocabulary) + occurrences, return_counts=True
    )
    text_indices, term_ids = np.divmod(pair_keys, max(len(vocabulary), 1))
    return vocabulary, SparseRows(
        term_ids, counts, np.searchsorted(text_indices, np.arange(len(words.bounds)))
    )


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: Sequence[str]
) -> np.ndarray:
    """Compute each term's smoothed IDF, 1 + ln((1 + N) / (1 + document frequency)), over all N rows of `docs`."""
    terms = pa.array(vocabulary, pa.string())

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last entry holds the total document count.
        doc_freqs = np.zeros(len(terms) + 1, np.int64)
        for batch in chunk_batches(batches):
            doc_freqs[:-1] += np.bincount(
                count_terms(Words.of(batch["text"]), terms)[1].terms,
                minlength=len(terms),
            )
            doc_freqs[-1] += len(batch)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_doc_freqs, "term BIGINT, holders BIGINT")
    )
    totals = np.zeros(len(terms) + 1)
    for term_id, total in (
        partial_counts.groupBy("term").agg(F.sum("holders")).collect()
    ):
        totals[term_id] = total
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


def tfidf_vectors(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised vectors with weights (1 + ln count) * idf. Terms whose `idf` is 0 are dropped."""
    in_vocabulary = idf[counts.terms] > 0
    terms = counts.terms[in_vocabulary]
    bounds = lengths_to_bounds(in_vocabulary)[counts.bounds]
    weights = (1 + np.log(counts.weights[in_vocabulary])) * idf[terms]
    row_indices = get_parent_indices(bounds)
    return SparseRows(
        terms,
        weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
        bounds,
    )
