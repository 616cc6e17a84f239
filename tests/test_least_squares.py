"""Tests for single-point fixes and network common mode against a single-node least-squares reference."""

from collections import defaultdict

import numpy as np
import pytest
from orbitloom.queries.ingest import single_point_fixes, single_point_offsets
from orbitloom.queries.ingest_sql import EARTH_FIXED_STATIONS, SIGHTINGS
from orbitloom.queries.positions import network_common_mode
from orbitloom.queries.positions_sql import DAILY_OFFSETS
from tests.support import assert_rows, read_rows, table_to_rows, run_sql

# Synthetic satellite positions, in kilometres.
SATELLITE_POSITIONS = {
    "G01": (26_000, 0, 0),
    "G02": (18_000, 18_000, 0),
    "G03": (18_000, -17_000, 5_000),
    "G04": (15_000, 3_000, 21_000),
    "G05": (17_000, 0, -20_000),
}


def _fit_position(observations: list[tuple[list[float], float]]) -> list[float]:
    satellites = (
        np.array([satellite_state[:3] for satellite_state, _ in observations]) * 1000
    )
    ranges = np.array(
        [
            range_m + 299.792458 * satellite_state[3]
            for satellite_state, range_m in observations
        ]
    )
    centroid = satellites.mean(axis=0)
    estimate = np.append(centroid / np.linalg.norm(centroid) * 6_371_000, 0)
    for _ in range(30):
        distances = np.linalg.norm(estimate[:3] - satellites, axis=1)
        design_matrix = np.column_stack(
            [(estimate[:3] - satellites) / distances[:, None], np.ones(len(ranges))]
        )
        estimate += np.linalg.lstsq(design_matrix, ranges - distances - estimate[3])[0]
    return estimate.tolist()


def _compute_expected_fixes(data_dir: str) -> list[tuple]:
    epochs = defaultdict(list)
    for delivery_id, timestamp, satellite_state, range_m in table_to_rows(
        run_sql(SIGHTINGS, data_dir)
    ):
        epochs[delivery_id, timestamp].append((satellite_state, range_m))
    return [
        (*epoch, len(observations), *_fit_position(observations))
        for epoch, observations in epochs.items()
        if len(observations) >= 5
    ]


@pytest.mark.parametrize("dataset", ["generated", "awkward", "empty"])
def test_single_point_fixes(spark, datasets, dataset):
    expected = _compute_expected_fixes(datasets[dataset])
    assert expected or dataset == "empty"
    assert_rows(single_point_fixes(spark, datasets[dataset]), expected, tolerance=1e-4)


@pytest.mark.parametrize("dataset", ["generated", "awkward"])
def test_single_point_offsets(spark, datasets, dataset):
    data_dir = datasets[dataset]
    stations_table = (
        run_sql(EARTH_FIXED_STATIONS, data_dir)
        .select(["station", "x", "y", "z"])
        .drop_null()
    )
    station_positions = {
        station: position for station, *position in table_to_rows(stations_table)
    }
    station_by_delivery = {
        row[0]: row[1].rpartition("/")[2][:4].lower()
        for row in read_rows(data_dir, "incoming_files")
    }
    distances = defaultdict(list)
    for delivery_id, _, _, *position, _ in _compute_expected_fixes(data_dir):
        if (station := station_by_delivery[delivery_id]) in station_positions:
            distances[delivery_id, station].append(
                float(np.linalg.norm(np.subtract(position, station_positions[station])))
            )
    expected = [
        (*key, len(offsets), min(offsets), max(offsets), min(offsets) > 1000)
        for key, offsets in distances.items()
    ]
    assert expected
    assert_rows(single_point_offsets(spark, data_dir), expected, tolerance=1e-4)


def _fit_levenberg_marquardt(satellites: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Fit one epoch with Levenberg-Marquardt, comparing residuals in extended precision."""

    def compute_residuals(estimate):
        return (
            ranges
            - np.sqrt(((estimate[:3] - satellites) ** 2).sum(axis=1))
            - estimate[3]
        )

    estimate, damping = np.zeros(4, np.longdouble), 1e-3
    for _ in range(1500):
        line_of_sight = (estimate[:3] - satellites).astype(float)
        jacobian = np.column_stack(
            [
                line_of_sight / np.linalg.norm(line_of_sight, axis=1, keepdims=True),
                np.ones(len(ranges)),
            ]
        )
        step = np.linalg.lstsq(
            jacobian.T @ jacobian + damping * np.eye(4),
            jacobian.T @ compute_residuals(estimate).astype(float),
        )[0]
        improved = (compute_residuals(estimate + step) ** 2).sum() < (
            compute_residuals(estimate) ** 2
        ).sum()
        estimate, damping = (
            (estimate + step, max(damping / 2, 1e-15))
            if improved
            else (estimate, damping * 3)
        )
        if np.linalg.norm(step) < 1e-4:
            break
    return estimate.astype(float)


def _compute_expected_common_mode(data_dir: str) -> list[tuple]:
    rows_by_network, expected = defaultdict(list), []
    for network, *row in table_to_rows(run_sql(DAILY_OFFSETS, data_dir).drop_null()):
        rows_by_network[network].append(row)
    for network, rows in rows_by_network.items():
        stations, days = (sorted({row[column] for row in rows}) for column in (0, 1))
        design_matrix = [
            [
                *(row[0] == station for station in stations),
                *(row[1] == day for day in days),
            ]
            for row in rows
        ]
        penalty = np.eye(len(stations) + len(days))[len(stations) :]
        targets = np.vstack([[row[2:] for row in rows], np.zeros((len(days), 3))])
        common_mode = np.linalg.lstsq(np.vstack([design_matrix, penalty]), targets)[0][
            len(stations) :
        ].tolist()
        expected += [
            (
                network,
                day,
                sum(row[1] == day for row in rows),
                *common_mode[days.index(day)],
            )
            for day in days
        ]
    return expected


@pytest.mark.parametrize(
    ("session", "dataset"),
    [
        ("spark", "generated"),
        ("spark", "awkward"),
        ("spark", "empty"),
        ("strained", "awkward"),
    ],
)
def test_network_common_mode(request, datasets, session, dataset):
    actual_df = network_common_mode(request.getfixturevalue(session), datasets[dataset])
    assert_rows(actual_df, _compute_expected_common_mode(datasets[dataset]))
