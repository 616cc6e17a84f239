"""Document quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training reduces to a
fixed-size linear system. Each partition computes partial sums of the normal equations, and only the totals
are collected to the driver. Scoring is a column expression and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, posexplode, stddev_pop

from orbitloom.llm.arrays import to_lists, to_matrix
from orbitloom.llm.document_statistics import (
    STATISTIC_NAMES,
    compute_document_statistics,
)
from orbitloom.llm.frames import sanitise_utf8
from orbitloom.llm.learning import NUM_FOLDS, Isotonic, sample_labelled_docs
from orbitloom.llm.text import chunk_batches, chunk_texts
from orbitloom.sources.scratch import Steps

# Lower bound on the standard deviation used to scale near-constant statistics.
_MIN_DEVIATION = 0.05

# Raw scores are rounded to this many decimal places and grouped for calibration.
_SCORE_DECIMALS = 3


@dataclass(frozen=True)
class FourierMap:
    """Maps statistics to random Fourier features that approximate a Gaussian kernel, plus a bias term.

    Statistics are first clipped to the training range, since the kernel cannot extrapolate beyond it.
    """

    lowest: np.ndarray
    highest: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, examples: DataFrame, n_frequencies: int, bandwidth: float, seed: int
    ) -> "FourierMap":
        """Sample a feature map, with `bandwidth` measured in standard deviations of each statistic in `examples`."""
        values = examples.select(posexplode("statistics").alias("place", "value"))
        summary = values.groupBy("place").agg(
            F.min("value"), F.max("value"), stddev_pop("value")
        )
        _, min_values, max_values, stddevs = np.array(
            sorted(summary.collect()) or np.zeros((len(STATISTIC_NAMES), 4))
        ).T
        normal_samples = np.random.default_rng(seed).standard_normal(
            (len(STATISTIC_NAMES), n_frequencies)
        )
        return cls(
            min_values,
            max_values,
            normal_samples / (bandwidth * np.maximum(stddevs, _MIN_DEVIATION)[:, None]),
        )

    @property
    def size(self) -> int:
        """The number of features."""
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = np.clip(statistics, self.lowest, self.highest) @ self.frequencies
        fourier_features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([fourier_features, np.ones(len(fourier_features))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier, a few tens of kilobytes in size."""

    features: FourierMap
    weights: np.ndarray
    calibration: Isotonic
    n_examples: int

    def score(self, text: Column) -> Column:
        """Return the probability that a text has label 1, based solely on its full content.

        Null text is scored as an empty string. A model with no training examples always returns 0.5.
        """

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            raw_scores = [
                self.features(compute_document_statistics(chunk)) @ self.weights
                for chunk in chunk_texts(texts)
            ]
            return pa.array(self.calibration(np.concatenate([[], *raw_scores])))

        return quality_score(sanitise_utf8(text))


def _with_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        yield batch.select(["label", "fold"]).append_column(
            "statistics", to_lists(compute_document_statistics(batch["text"]))
        )


def _iter_fold_features(
    features: FourierMap, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the fold index, feature matrix and labels for each fold of each batch."""
    for batch in filter(len, batches):
        feature_matrix = features(to_matrix(batch["statistics"]))
        labels, folds = batch["label"].to_numpy(), batch["fold"].to_numpy()
        yield from (
            (fold, feature_matrix[folds == fold], labels[folds == fold])
            for fold in range(NUM_FOLDS)
        )


def _build_normal_equations(examples: DataFrame, features: FourierMap) -> np.ndarray:
    """Return the augmented matrix `[Z.T @ Z | Z.T @ y]` for each fold."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((features.size, NUM_FOLDS, features.size + 1))
        for fold, feature_matrix, labels in _iter_fold_features(features, batches):
            sums[:, fold] += feature_matrix.T @ np.column_stack(
                [feature_matrix, labels]
            )
        yield pa.record_batch(
            {
                "row": np.arange(features.size),
                "sums": to_lists(sums.reshape(features.size, -1)),
            }
        )

    def merge_row_sums(partial_sums: pa.Table) -> pa.Table:
        total = to_matrix(partial_sums["sums"]).sum(axis=0, keepdims=True)
        return pa.table({"row": partial_sums["row"][:1], "sums": to_lists(total)})

    schema = "row BIGINT, sums ARRAY<DOUBLE>"
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    row_sums = (
        examples.coalesce(parallelism)
        .mapInArrow(sum_partition, schema)
        .groupBy("row")
        .applyInArrow(merge_row_sums, schema)
    )
    equations = np.zeros((NUM_FOLDS, features.size, features.size + 1))
    for row, sums in row_sums.collect():
        equations[:, row] = np.reshape(sums, (NUM_FOLDS, -1))
    return equations


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _score_out_of_fold(
    features: FourierMap,
    weights_without: list[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for fold, feature_matrix, labels in _iter_fold_features(features, batches):
        raw_scores = np.clip(feature_matrix @ weights_without[fold], 0, 1).round(
            _SCORE_DECIMALS
        )
        yield pa.record_batch({"raw": raw_scores, "label": labels})


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    n_frequencies: int = 128,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on the `text` of at most `max_examples` documents that have a `label`; see `sample_labelled_docs`.

    Normal equations are aggregated per fold, so fitting the out-of-fold models for calibration needs no extra pass.
    Duplicate rows in `docs` all count, and other columns are ignored. Empty inputs produce a model with no examples.
    """
    with Steps(docs.sparkSession) as steps:
        sample = sample_labelled_docs(docs, labels, max_examples)
        sample_stats = sample.mapInArrow(
            _with_statistics, "label INT, fold INT, statistics ARRAY<DOUBLE>"
        )
        examples = steps.materialise(sample_stats)
        features = FourierMap.draw(examples, n_frequencies, bandwidth, seed)
        equations_by_fold = _build_normal_equations(examples, features)
        total = equations_by_fold.sum(axis=0)
        score_folds = partial(
            _score_out_of_fold,
            features,
            [_solve_ridge(total - held_out, ridge) for held_out in equations_by_fold],
        )
        scored = examples.mapInArrow(score_folds, "raw DOUBLE, label INT")
        counts = (
            scored.groupBy("raw")
            .agg(F.sum("label"), count("*").alias("examples"))
            .collect()
        )
    return QualityModel(
        features,
        _solve_ridge(total, ridge),
        Isotonic.fit(counts),
        sum(row.examples for row in counts),
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep documents scoring at least `threshold`, with all columns. No-op if the model has no training examples."""
    return (
        docs.filter(model.score(col("text")) >= threshold) if model.n_examples else docs
    )
