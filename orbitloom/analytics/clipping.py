"""Estimate each station's mean position and repeatability with iterative sigma clipping.

Each iteration drops fixes that are too many standard deviations from the mean of the remaining fixes,
until none are dropped. Series that fit in a single task run all their iterations there. Larger series
are clipped together, with one distributed aggregation per iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    collect_list,
    count,
    expr,
    flatten,
    stddev_pop,
)

from orbitloom.analytics.offsets import DIRECTIONS, with_position_labels, offsets
from orbitloom.operators.skew import lookup_join, split_by_group_size
from orbitloom.schemas import DOUBLE, INT, LONG, STRING, build_schema
from orbitloom.sources.scratch import IterationCheckpoint

MAX_DEVIATIONS = 3
# Prevents floating-point error from clipping a constant series.
CLIP_TOLERANCE_M = 1e-6

_SERIES_KEYS = ["station", "profile"]
_STATISTIC_COLUMNS = [
    f"{prefix}{direction}_m" for prefix in ("", "sd_") for direction in DIRECTIONS
]
_CLIPPED_SCHEMA = build_schema(
    station=STRING,
    profile=STRING,
    fixes=LONG,
    kept=LONG,
    rounds=INT,
    **dict.fromkeys(_STATISTIC_COLUMNS, DOUBLE),
)


def _clip_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Run vectorised sigma clipping on a batch. Its series are concatenated, with one row of three offsets per fix."""
    values = batch["offsets"].flatten().to_numpy().reshape(-1, len(DIRECTIONS))
    inlier_counts = batch["fixes"].to_numpy().copy()
    iterations = np.zeros(batch.num_rows, np.int32)
    statistics = np.empty((batch.num_rows, len(_STATISTIC_COLUMNS)))
    active_series = np.arange(batch.num_rows)
    while len(active_series):
        sizes = inlier_counts[active_series]
        starts = np.cumsum(sizes) - sizes
        means = np.add.reduceat(values, starts) / sizes[:, None]
        distances = np.abs(values - means.repeat(sizes, axis=0))
        stddevs = np.sqrt(np.add.reduceat(distances**2, starts) / sizes[:, None])
        statistics[active_series] = np.hstack([means, stddevs])

        is_outlier = (
            distances
            > (MAX_DEVIATIONS * stddevs + CLIP_TOLERANCE_M).repeat(sizes, axis=0)
        ).any(axis=1)
        outlier_counts = np.add.reduceat(is_outlier, starts)
        inlier_counts[active_series] -= outlier_counts
        values = values[~is_outlier & (outlier_counts > 0).repeat(sizes)]
        active_series = active_series[outlier_counts > 0]
        iterations[active_series] += 1
    return pa.record_batch(
        [
            *batch.select([*_SERIES_KEYS, "fixes"]).columns,
            inlier_counts,
            iterations,
            *statistics.T,
        ],
        _CLIPPED_SCHEMA.names,
    )


def _clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_clip_batch, batches)


def _clip_with_arrow(df: DataFrame) -> DataFrame:
    flat_offsets = flatten(collect_list(array(*DIRECTIONS))).alias("offsets")
    return (
        df.groupBy(_SERIES_KEYS)
        .agg(count("*").alias("fixes"), flat_offsets)
        .mapInArrow(_clip_batches, _CLIPPED_SCHEMA)
    )


def _offset_aggregates() -> list[Column]:
    means = (avg(direction).alias(f"{direction}_m") for direction in DIRECTIONS)
    stddevs = (
        stddev_pop(direction).alias(f"sd_{direction}_m") for direction in DIRECTIONS
    )
    return [count("*").alias("kept"), *means, *stddevs]


def _narrow_bounds() -> Iterator[str]:
    """Yield SQL that intersects the current bounds with the clipping interval around the latest mean."""
    for direction in DIRECTIONS:
        threshold = f"({MAX_DEVIATIONS} * sd_{direction}_m + {CLIP_TOLERANCE_M})"
        yield f"greatest(low_{direction}, nanvl({direction}_m - {threshold}, NULL)) AS low_{direction}"
        yield f"least(high_{direction}, {direction}_m + {threshold}) AS high_{direction}"


def _clip_distributed(df: DataFrame) -> DataFrame:
    """Sigma-clip large series by tracking their bounds, which only shrink because dropped fixes stay excluded."""
    initial_bounds = (
        f"double(NULL) AS {bound}_{direction}"
        for direction in DIRECTIONS
        for bound in ("low", "high")
    )
    is_outlier = " OR ".join(
        f"{name} < low_{name} OR {name} > high_{name}" for name in DIRECTIONS
    )
    state = df.groupBy(_SERIES_KEYS).agg(*_offset_aggregates())
    state = state.selectExpr(
        "*", "kept AS fixes", "0 AS rounds", "true AS unsettled", *initial_bounds
    )
    checkpoint = IterationCheckpoint()
    while True:
        state = checkpoint.advance(state)
        bounds = state.filter("unsettled").selectExpr(
            *_SERIES_KEYS, "fixes", "rounds", "kept AS before", *_narrow_bounds()
        )
        if bounds.isEmpty():
            return state.select(_CLIPPED_SCHEMA.names)
        state = (
            lookup_join(df, bounds, _SERIES_KEYS)
            .filter(f"({is_outlier}) IS NOT TRUE")
            .groupBy(bounds.columns)
            .agg(*_offset_aggregates())
            .withColumns(
                {
                    "unsettled": expr("kept < before"),
                    "rounds": expr("rounds + int(kept < before)"),
                }
            )
            .select(state.columns)
            .union(state.filter("NOT unsettled"))
        )


def compute_clipped_station_offsets(
    positions: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return sigma-clipped offset statistics per station and profile.

    `kept` counts the remaining fixes, and `rounds` counts the iterations that dropped at least one.
    """
    offsets_df = offsets(positions, stations).select(*_SERIES_KEYS, *DIRECTIONS)
    small_groups, large_groups = split_by_group_size(
        offsets_df, _SERIES_KEYS, superset=with_position_labels(positions)
    )
    clipped = _clip_with_arrow(small_groups)
    return (
        clipped
        if large_groups is None
        else clipped.union(_clip_distributed(large_groups))
    )
