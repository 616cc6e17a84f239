"""Estimate the daily common-mode error shared by all stations in a network.

A station's daily offset is modelled as a per-station constant plus the network's value b for that day,
fitted by least squares with L2 regularisation on b. Eliminating the constants gives, per network,

    b + sum over the day's stations of (b - station's mean of b) = the same sum for the daily offsets.

This system is symmetric with all eigenvalues at least 1, so the error in b is bounded by the residual.
The conjugate gradient method solves it using only sums, without building a day-by-day matrix. Networks
that fit in a single task are solved there; larger ones run the same steps as distributed aggregations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    nanvl,
    try_divide,
    when,
    zeroifnull,
)

from orbitloom.analytics.offsets import DIRECTIONS, compute_daily_offsets
from orbitloom.operators.skew import lookup_join, split_by_group_size
from orbitloom.schemas import DATE, DOUBLE, LONG, STRING, build_schema
from orbitloom.sources.scratch import IterationCheckpoint, materialise

TOLERANCE_M = 1e-8

_COMMON_MODE_COLUMNS = {direction: f"common_{direction}_m" for direction in DIRECTIONS}
_COMMON_MODE_SCHEMA = build_schema(
    network=STRING,
    day=DATE,
    stations=LONG,
    **dict.fromkeys(_COMMON_MODE_COLUMNS.values(), DOUBLE),
)
# Each (network, direction) pair is one linear system, with one unknown per day.
_SYSTEM_KEYS = ["network", "direction"]


def _solve_in_task(network: pa.Table) -> pa.Table:
    days, stations = (
        network[name].combine_chunks().dictionary_encode()
        for name in ("day", "station")
    )
    day_idx = days.indices.to_numpy()
    station_idx = stations.indices.to_numpy()
    stations_per_day = np.bincount(day_idx)
    days_per_station = np.bincount(station_idx)

    def compute_centred_sums(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            day_idx,
            values - (np.bincount(station_idx, values) / days_per_station)[station_idx],
        )

    def solve(values: np.ndarray) -> np.ndarray:
        residual = compute_centred_sums(values)
        common_mode = np.zeros_like(residual)
        search_direction = np.zeros_like(residual)
        rho = 1.0
        while residual @ residual > TOLERANCE_M**2:
            preconditioned = residual / (stations_per_day + 1)
            search_direction = (
                preconditioned + (residual @ preconditioned) / rho * search_direction
            )
            rho = residual @ preconditioned
            matvec = search_direction + compute_centred_sums(search_direction[day_idx])
            step_size = rho / (search_direction @ matvec)
            common_mode = common_mode + step_size * search_direction
            residual = residual - step_size * matvec
        return common_mode

    labels = [
        network["network"][: len(days.dictionary)],
        days.dictionary,
        stations_per_day,
    ]
    return pa.table(
        [*labels, *(solve(network[name].to_numpy()) for name in DIRECTIONS)],
        _COMMON_MODE_SCHEMA.names,
    )


def _compute_centred_sums(values: DataFrame) -> DataFrame:
    """Subtract each station's mean, then sum per system and day as `total`. Expects one value per station-day."""
    centred = col("value") - avg("value").over(
        Window.partitionBy(*_SYSTEM_KEYS, "station")
    )
    per_day = values.withColumn("value", centred).groupBy(*_SYSTEM_KEYS, "day")
    return per_day.agg(F.sum("value").alias("total"), count("*").alias("stations"))


def _sum_over_days(expr: str) -> Column:
    return F.sum(F.expr(expr)).over(Window.partitionBy(_SYSTEM_KEYS))


def _update_search_direction(state: DataFrame) -> DataFrame:
    """Compute each system's next search direction (`heading`) and flag unconverged systems as `unsolved`."""
    rho = _sum_over_days("residual * residual / (stations + 1)")
    previous_direction_term = zeroifnull(try_divide(rho, "weight")) * col("heading")
    return state.withColumns(
        {
            "heading": F.expr("residual / (stations + 1)") + previous_direction_term,
            "weight": rho,
            "unsolved": nanvl(_sum_over_days("residual * residual"), lit(0.0))
            > TOLERANCE_M**2,
        }
    )


def _apply_line_search(state: DataFrame, station_days: DataFrame) -> DataFrame:
    """Take the step along the search direction that minimises the least-squares objective."""
    join_keys = [*_SYSTEM_KEYS, "day"]
    search_directions = lookup_join(
        station_days, state.selectExpr(*join_keys, "heading AS value"), join_keys
    )
    step_size = when(
        col("unsolved"), try_divide("weight", _sum_over_days("heading * response"))
    ).otherwise(0)
    return (
        state.join(_compute_centred_sums(search_directions).drop("stations"), join_keys)
        .withColumn("response", F.expr("heading + total"))
        .withColumn("step", step_size)
        .withColumns(
            {
                "common": F.expr("common + step * heading"),
                "residual": F.expr("residual - step * response"),
            }
        )
        .select(state.columns)
    )


def _solve_distributed(daily_offsets: DataFrame) -> DataFrame:
    values = daily_offsets.unpivot(
        ["network", "station", "day"], list(DIRECTIONS), "direction", "value"
    )
    initial_exprs = (
        "total AS residual",
        "0D AS common",
        "0D AS heading",
        "1D AS weight",
    )
    checkpoint = IterationCheckpoint()
    state = checkpoint.advance(
        _update_search_direction(
            _compute_centred_sums(values).selectExpr(
                *_SYSTEM_KEYS, "day", "stations", *initial_exprs
            )
        )
    )
    while not state.filter("unsolved").isEmpty():
        state = checkpoint.advance(
            _update_search_direction(_apply_line_search(state, values.drop("value")))
        )
    pivoted = (
        state.groupBy("network", "day", "stations")
        .pivot("direction", list(DIRECTIONS))
        .sum("common")
    )
    return pivoted.withColumnsRenamed(_COMMON_MODE_COLUMNS)


def estimate_network_common_mode(
    positions: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the number of stations with precise fixes and their common-mode offset per network and day."""
    network_stations = stations.filter("network IS NOT NULL")
    daily_offsets = materialise(
        compute_daily_offsets(positions, network_stations).join(
            network_stations.select("station", "network"), "station"
        )
    )
    small_groups, large_groups = split_by_group_size(daily_offsets, ["network"])
    common_mode = small_groups.groupBy("network").applyInArrow(
        _solve_in_task, _COMMON_MODE_SCHEMA
    )
    return (
        common_mode
        if large_groups is None
        else common_mode.unionByName(_solve_distributed(large_groups))
    )
