"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

Toxic and clean texts differ in only a few words, a signal that the full vocabulary would dilute, so vectors
are restricted to discriminative terms selected from the labelled examples. Neighbours are retrieved from a
block-max index, combined in a distance-weighted vote, and returned as evidence. Scoring is a column expression
and requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, explode, lit, log, when

from orbitloom.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    get_parent_indices,
    ranges,
    to_binary,
)
from orbitloom.llm.block_max import BlockMaxIndex, SparseRows
from orbitloom.llm.frames import SharedModel, filter_by_ids
from orbitloom.llm.learning import NUM_FOLDS, Isotonic, sample_labelled_docs
from orbitloom.llm.near_duplicates import SimilarityConfig, sketch_documents
from orbitloom.llm.terms import count_terms, inverse_document_frequencies, tfidf_vectors
from orbitloom.llm.text import Words, chunk_batches, chunk_texts
from orbitloom.operators.skew import lookup_join
from orbitloom.sources.scratch import Steps

# Use a few long LSH bands. Examples that match on any band are treated as near-duplicates.
_NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(bands=8, band_size=4)

# In a large sample, even a weak association between a common word and the label is significant. To be selected,
# a term must also be more than this many times as frequent in toxic examples as in clean ones.
_MIN_LIFT = 3

# Votes are weighted by 1 / (cosine distance + this), so that a single exact match doesn't dominate the result.
_DISTANCE_FLOOR = 0.1

# A vote based on one word is less reliable than one based on many, so votes are calibrated separately for each
# support level: the number of occurrences of vocabulary terms in the text, capped at this value.
_MAX_SUPPORT = 4
_VOTE_DECIMALS = 3

_PREDICTION_SCHEMA = "score DOUBLE, vote DOUBLE, evidence ARRAY<STRUCT<doc_id: BIGINT, label: INT, cosine: DOUBLE>>"


@dataclass(frozen=True)
class Examples:
    """Labelled texts represented as sparse counts of vocabulary terms."""

    ids: np.ndarray
    labels: np.ndarray
    counts: SparseRows

    @classmethod
    def of(cls, table: pa.Table) -> "Examples":
        """Build examples from an Arrow table with `doc_id`, `label`, `terms` and `counts` columns."""
        terms, bounds = from_binary(table["terms"].combine_chunks(), np.int32)
        counts, _ = from_binary(table["counts"].combine_chunks(), np.int32)
        return cls(
            table["doc_id"].to_numpy(),
            table["label"].to_numpy(),
            SparseRows(terms, counts, bounds),
        )


class NeighbourIndex:
    """Block-max index for nearest-neighbour search over examples. Terms whose `idf` is 0 are out of vocabulary."""

    def __init__(self, examples: Examples, idf: np.ndarray, neighbours: int):
        vectors = tfidf_vectors(examples.counts, idf)
        lengths = np.diff(vectors.bounds)
        # Vectors with the same number of terms have similar weights, so grouping them keeps block maxima tight.
        order = np.lexsort((examples.ids, lengths))[np.count_nonzero(lengths == 0) :]
        entries = ranges(vectors.bounds[order], lengths[order])
        sorted_vectors = SparseRows(
            vectors.terms[entries],
            vectors.weights[entries],
            lengths_to_bounds(lengths[order]),
        )
        self._index = BlockMaxIndex(sorted_vectors, len(idf))
        self._ids = examples.ids[order]
        self._labels = examples.labels[order]
        self._idf, self._neighbours = idf, neighbours

    def vote(self, counts: SparseRows) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each text's support, the weighted fraction of its neighbours with label 1, and its neighbours."""
        vectors = tfidf_vectors(counts, self._idf)
        matches = [(np.empty(0, np.int64), np.empty(0))]
        match_counts = np.zeros(len(vectors), np.int64)
        for text_index in np.flatnonzero(np.diff(vectors.bounds)):
            matches.append(
                self._index.search(*vectors.row(text_index), self._neighbours)
            )
            match_counts[text_index] = len(matches[-1][0])
        rows, cosines = map(np.concatenate, zip(*matches, strict=True))
        bounds = lengths_to_bounds(match_counts)
        labels = self._labels[rows]
        weights = 1 / (1 - cosines + _DISTANCE_FLOOR)

        toxic_weight, total_weight = (
            np.bincount(get_parent_indices(bounds), w, len(vectors))
            for w in (weights * labels, weights)
        )
        support = np.diff(
            lengths_to_bounds(counts.weights * (self._idf[counts.terms] > 0))[
                counts.bounds
            ]
        )
        neighbours = pa.StructArray.from_arrays(
            [self._ids[rows], labels, cosines], ["doc_id", "label", "cosine"]
        )
        evidence = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), neighbours)
        return (
            np.minimum(support, _MAX_SUPPORT),
            toxic_weight / np.where(match_counts, total_weight, 1),
            evidence,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-nearest-neighbours classifier with one calibration curve per support level."""

    vocabulary: pa.Array
    voters: NeighbourIndex
    calibrations: list[Isotonic]

    def _judge(self, texts: pa.Array) -> pa.Array:
        support, votes, evidence = self.voters.vote(
            count_terms(Words.of(texts), self.vocabulary)[1]
        )
        scores = np.choose(
            support, [calibration(votes) for calibration in self.calibrations]
        )
        return pa.StructArray.from_arrays(
            [scores, votes, evidence], ["score", "vote", "evidence"]
        )

    def verdict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column of `score` (probability of label 1), raw `vote` and `evidence` (nearest first).

        The result depends only on the full text. Distance ties are broken by fewest terms, then
        smallest id. A text that shares no term with any example, such as a null or empty one,
        has no evidence and is scored like the training examples that had no neighbours.
        """
        shared_model = SharedModel(spark, self)

        @arrow_udf(_PREDICTION_SCHEMA)
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    shared_model.get()._judge(chunk)
                    for chunk in chunk_texts(texts) or [texts]
                ]
            )

        return toxicity(text.cast("string"))


def _deduplicate_examples(sample: DataFrame, steps: Steps) -> DataFrame:
    """Drop near-duplicate examples so that rare words in a heavily duplicated text don't appear discriminative."""
    doc_buckets = steps.materialise(
        sketch_documents(sample, _NEAR_DUPLICATE_SIMILARITY).select(
            "doc_id", explode("buckets").alias("bucket")
        )
    )
    min_ids = doc_buckets.groupBy("bucket").agg(F.min("doc_id").alias("first"))
    duplicate_ids = (
        lookup_join(doc_buckets, min_ids, ["bucket"])
        .filter("doc_id > first")
        .select("doc_id")
        .distinct()
    )
    return filter_by_ids(sample, steps.materialise(duplicate_ids), "left_anti")


def _fold_label_column(fold: int, label: int) -> str:
    return f"fold_{fold}_label_{label}"


_FOLD_LABEL_COLUMNS = [
    _fold_label_column(fold, label) for fold in range(NUM_FOLDS) for label in (0, 1)
]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the examples containing each term, by fold and label."""
    for batch in chunk_batches(batches):
        terms, counts = count_terms(Words.of(batch["text"]))
        column_indices = (2 * batch["fold"].to_numpy() + batch["label"].to_numpy())[
            get_parent_indices(counts.bounds)
        ]
        doc_freqs = np.bincount(
            column_indices * len(terms) + counts.terms,
            minlength=len(_FOLD_LABEL_COLUMNS) * len(terms),
        )
        yield pa.record_batch(
            [terms, *doc_freqs.reshape(len(_FOLD_LABEL_COLUMNS), len(terms))],
            ["term", *_FOLD_LABEL_COLUMNS],
        )


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    """Return the Bernoulli log-likelihood of the label counts at their observed toxic rate."""

    def x_log_x(count: Column) -> Column:
        return when(count > 0, count * log(count)).otherwise(0)

    return x_log_x(toxic) + x_log_x(clean) - x_log_x(toxic + clean)


def _select_discriminative_terms(
    doc_freqs: DataFrame,
    example_counts: dict[str, int],
    folds: list[int],
    g_threshold: float,
    max_terms: int,
) -> list[str]:
    """Select terms that are overrepresented in the toxic examples of `folds` and significant under a G-test."""
    toxic, clean = (
        sum(col(_fold_label_column(fold, label)) for fold in folds) for label in (1, 0)
    )
    total_toxic, total_clean = (
        lit(
            sum(
                example_counts.get(_fold_label_column(fold, label), 0) for fold in folds
            )
        )
        for label in (1, 0)
    )
    split_log_likelihood = _log_likelihood(toxic, clean) + _log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    scored_terms = doc_freqs.withColumn(
        "g", 2 * (split_log_likelihood - _log_likelihood(total_toxic, total_clean))
    )
    selected_terms = scored_terms.filter(
        (toxic * total_clean > _MIN_LIFT * clean * total_toxic)
        & (col("g") >= g_threshold)
    )
    return [
        row.term
        for row in selected_terms.orderBy(desc("g"), "term")
        .select("term")
        .take(max_terms)
    ]


def _build_vocabularies(
    sample: DataFrame, example_counts: dict[str, int], max_terms: int, steps: Steps
) -> list[list[str]]:
    """Build one vocabulary with each fold held out, followed by one from all examples."""
    schema = ", ".join(
        ["term STRING", *(f"{column} BIGINT" for column in _FOLD_LABEL_COLUMNS)]
    )
    all_doc_freqs = (
        sample.mapInArrow(_count_document_frequencies, schema)
        .groupBy("term")
        .agg(*(F.sum(c).alias(c) for c in _FOLD_LABEL_COLUMNS))
    )
    doc_freqs = steps.materialise(
        all_doc_freqs.filter(
            sum(col(_fold_label_column(fold, 1)) for fold in range(NUM_FOLDS)) > 1
        )
    )
    # Correct for multiple testing: among n uninformative terms, the largest G statistic is about 2 ln n.
    g_threshold = 2 * math.log(doc_freqs.count() + 1)
    training_folds = [
        [fold for fold in range(NUM_FOLDS) if fold != held_out]
        for held_out in range(NUM_FOLDS + 1)
    ]
    return [
        _select_discriminative_terms(
            doc_freqs, example_counts, folds, g_threshold, max_terms
        )
        for folds in training_folds
    ]


def _with_term_counts(sample: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Replace each example's text with its `terms` and `counts`."""

    def vectorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            vectors = count_terms(Words.of(batch["text"]), vocabulary)[1]
            terms, counts = (
                to_binary(values.astype(np.int32), vectors.bounds)
                for values in (vectors.terms, vectors.weights)
            )
            labels = batch.select(["doc_id", "label", "fold"])
            yield labels.append_column("terms", terms).append_column("counts", counts)

    return sample.mapInArrow(
        vectorize_partition,
        "doc_id BIGINT, label INT, fold INT, terms BINARY, counts BINARY",
    )


def _calibrate(
    examples: DataFrame, neighbour_indexes: list[NeighbourIndex], prior: float
) -> list[Isotonic]:
    """Fit an isotonic calibration curve for each support level from out-of-fold votes."""
    shared_indexes = SharedModel(examples.sparkSession, neighbour_indexes)

    def predict_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, neighbour_index in enumerate(shared_indexes.get()):
                held_out = Examples.of(
                    pa.table(batch).filter(batch["fold"].to_numpy() == fold)
                )
                support, votes, _ = neighbour_index.vote(held_out.counts)
                yield pa.record_batch(
                    {
                        "support": support,
                        "vote": votes.round(_VOTE_DECIMALS),
                        "label": held_out.labels,
                    }
                )

    votes = examples.mapInArrow(
        predict_out_of_fold, "support BIGINT, vote DOUBLE, label INT"
    )
    counts = (
        votes.groupBy("support", "vote").agg(F.sum("label"), F.count("*")).collect()
    )
    counts_by_support = (
        [row[1:] for row in counts if row.support == level]
        for level in range(_MAX_SUPPORT + 1)
    )
    return [Isotonic.fit(vote_counts, prior) for vote_counts in counts_by_support]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 2_000,
    neighbours: int = 15,
) -> ToxicityModel:
    """Fit a model on up to `max_examples` labelled documents (see `sample_labelled_docs`) and `max_terms` terms.

    These two limits bound the model size. Document frequencies are computed over all of `docs`. Near-duplicate
    examples are dropped, and other columns are ignored. With no examples, every score is 0.5.
    """
    with Steps(docs.sparkSession) as steps:
        sample = _deduplicate_examples(
            steps.materialise(sample_labelled_docs(docs, labels, max_examples)), steps
        )
        example_counts = {
            _fold_label_column(fold, label): count
            for fold, label, count in sample.groupBy("fold", "label").count().collect()
        }
        vocabularies = _build_vocabularies(sample, example_counts, max_terms, steps)
        terms = sorted(set().union(*vocabularies))
        vocabulary = pa.array(terms, pa.string())
        idf = inverse_document_frequencies(docs, terms)
        examples = steps.materialise(
            _with_term_counts(sample, vocabulary).dropDuplicates(["doc_id"])
        )

        nonempty_examples = examples.filter("length(terms) > 0").toArrow()
        neighbour_indexes = []
        for fold, fold_terms in enumerate(vocabularies):
            training_examples = Examples.of(
                nonempty_examples.filter(nonempty_examples["fold"].to_numpy() != fold)
            )
            neighbour_indexes.append(
                NeighbourIndex(
                    training_examples, idf * np.isin(terms, fold_terms), neighbours
                )
            )
        full_index = neighbour_indexes.pop()
        toxic_count = sum(
            example_counts.get(_fold_label_column(fold, 1), 0)
            for fold in range(NUM_FOLDS)
        )
        prior = (toxic_count + 0.5) / (sum(example_counts.values()) + 1)
        return ToxicityModel(
            vocabulary, full_index, _calibrate(examples, neighbour_indexes, prior)
        )
