"""Shared classifier utilities: bounded sampling of labelled texts, fold assignment and isotonic calibration."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from orbitloom.llm.frames import select_texts

# Calibration uses only out-of-fold predictions.
NUM_FOLDS = 4


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most `max_examples` labelled ids by id hash, returning `doc_id`, `text`, `label` and `fold`.

    `labels` has columns `doc_id` and `label`. Null ids and labels other than 0 and 1 are ignored, and an id with
    both labels resolves to 1. Identical texts share a fold. The size limit lets the labels be broadcast, so no
    text is shuffled.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    fold = pmod(xxhash64("text"), lit(NUM_FOLDS)).cast("int")
    return (
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("fold", fold)
    )


@dataclass(frozen=True)
class Isotonic:
    """A non-decreasing map from raw scores to the positive rate: constant within each pool, linear between pools."""

    scores: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(
        cls, counts: Iterable[tuple[float, int, int]], prior: float = 0.5
    ) -> "Isotonic":
        """Fit to (raw score, positive count, total count) tuples with the pool adjacent violators algorithm.

        Each pool is smoothed with one pseudo-example labelled `prior`. With no examples, the model predicts `prior`.
        """
        pools: list[tuple[float, float, int, int]] = []
        for max_score, positives, total in sorted(counts):
            min_score = max_score
            while pools and pools[-1][2] * total >= positives * pools[-1][3]:
                min_score, _, prev_positives, prev_total = pools.pop()
                positives = positives + prev_positives
                total = total + prev_total
            pools.append((min_score, max_score, positives, total))
        pool_stats = np.array(pools or [(0, 0, 0, 0)], float)
        positive_rates = np.maximum.accumulate(
            (pool_stats[:, 2] + prior) / (pool_stats[:, 3] + 1)
        )
        return cls(pool_stats[:, :2].ravel(), np.repeat(positive_rates, 2))

    def __call__(self, raw: np.ndarray | float) -> np.ndarray:
        return np.interp(raw, self.scores, self.shares)
