"""Tests that the models beat a constant baseline on held-out rows and handle little or no training data."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from orbitloom.models.errors import station_noise_clusters
from orbitloom.models.runs import predict_failures, predict_runtimes
from orbitloom.queries import models, models_sql
from orbitloom.schemas import (
    CATALOG_SCHEMA,
    POSITIONS_SCHEMA,
    SOLVER_RUNS_SCHEMA,
    STATIONS_SCHEMA,
)
from tests.samples import MIDNIGHT, daily_observation, to_datetime, position, solver_run
from tests.support import (
    assert_rows,
    create_df,
    get_generated_dataset_dir,
    table_to_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def large() -> str:
    return get_generated_dataset_dir("sf0.1")


def _compute_error_ratio(
    predictions_df: DataFrame,
    held_out_sql: str,
    data_dir: str,
    error_cap: float = math.inf,
) -> float:
    """Assert that exactly the held-out rows are scored; return the capped MAE relative to a constant baseline."""
    *key_columns, actual, predicted = predictions_df.toArrow().columns
    *expected_key_columns, expected, baseline = run_sql(held_out_sql, data_dir).columns
    column_names = predictions_df.columns[:-1]
    assert_rows(
        pa.table([*key_columns, actual], column_names),
        table_to_rows(pa.table([*expected_key_columns, expected], column_names)),
    )
    assert np.isfinite(predicted).all() and np.greater(predicted, 0).all()
    errors = np.abs(np.subtract(actual, predicted))
    baseline_errors = np.abs(np.subtract(expected, baseline))
    return (
        np.minimum(errors, error_cap).mean()
        / np.minimum(baseline_errors, error_cap).mean()
    )


def test_runtime_model_beats_baseline(spark, large):
    assert (
        _compute_error_ratio(
            models.solver_runtime_model(spark, large),
            models_sql.HELD_OUT_RUNTIMES,
            large,
        )
        <= 0.8
    )


def test_failure_model_meets_auc_threshold(spark, large):
    predictions = models.solver_failure_model(spark, large).toArrow()
    assert_rows(
        predictions.drop_columns("risk"),
        table_to_rows(run_sql(models_sql.HELD_OUT_FAILURES, large)),
    )
    failed = predictions["failed"].to_numpy()
    risk = predictions["risk"].to_numpy()
    assert ((risk >= 0) & (risk <= 1)).all()
    roc_auc = (np.sign(risk[failed][:, None] - risk[~failed]).mean() + 1) / 2
    assert roc_auc >= 0.7


def test_position_error_model_beats_baseline(spark, large):
    predictions_df = models.position_error_model(spark, large)
    for error_cap_m in (10, math.inf):
        assert (
            _compute_error_ratio(
                predictions_df, models_sql.HELD_OUT_POSITION_ERRORS, large, error_cap_m
            )
            <= 0.85
        )


def test_predictions_are_finite_for_edge_case_fixes(spark, datasets):
    predictions = models.position_error_model(spark, datasets["awkward"]).collect()
    assert predictions and all(0 <= row.predicted_m < math.inf for row in predictions)


def test_predictions_are_null_without_training_data_and_defined_with_one_row(spark):
    runs = [
        solver_run(0, daily_observation("abcd.24o")),
        solver_run(1, daily_observation("unseen"), "new.conf", 0),
    ]
    input_dfs = create_df(spark, runs, SOLVER_RUNS_SCHEMA), create_df(
        spark, [daily_observation("unseen")] * 2, CATALOG_SCHEMA
    )
    stations_df = create_df(spark, [], STATIONS_SCHEMA)
    cutoff_before_runs = to_datetime(MIDNIGHT)
    cutoff_between_runs = to_datetime(MIDNIGHT + 1)
    assert_rows(
        predict_runtimes(*input_dfs, cutoff_before_runs),
        [(0, 10.0, None), (1, 10.0, None)],
    )
    assert_rows(
        predict_failures(*input_dfs, stations_df, cutoff_before_runs),
        [(0, False, None), (1, False, None)],
    )
    assert_rows(predict_runtimes(*input_dfs, cutoff_between_runs), [(1, 10.0, 10.0)])
    assert_rows(
        predict_failures(*input_dfs, stations_df, cutoff_between_runs),
        [(1, False, 0.0)],
    )


@pytest.mark.parametrize("dataset", ["generated", "awkward"])
def test_each_station_is_assigned_to_nearest_centroid(spark, datasets, dataset):
    assignments = models.station_noise_clusters(spark, datasets[dataset]).toArrow()
    assert_rows(
        assignments.drop_columns("cluster"),
        table_to_rows(run_sql(models_sql.STATION_NOISE, datasets[dataset])),
    )
    features = np.log(
        np.maximum(
            np.column_stack([assignments["horizontal_m"], assignments["vertical_m"]]),
            0.0001,
        )
    )
    clusters = assignments["cluster"].to_numpy()
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in range(3)]
    )
    assert centroids[0, 0] <= centroids[1, 0] <= centroids[2, 0]
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1) == clusters
    ).all()


@pytest.mark.parametrize(
    ("errors", "clusters"),
    [([], []), ([0, 0], [0, 0]), ([1e-5, 0, 1e-5], [1, 0, 1]), ([0, 1e308], [0, 1])],
)
def test_fewer_than_three_distinct_noise_levels_get_one_cluster_each(
    spark, errors, clusters
):
    stations = [(f"{i:04}", None, None, 0.0, 0.0, 0.0) for i in range(len(errors))]
    fixes = [
        position(f"{i:04}_P", MIDNIGHT, latitude=error)
        for i, error in enumerate(errors)
    ] * 20
    assignments_df = station_noise_clusters(
        create_df(spark, fixes, POSITIONS_SCHEMA),
        create_df(spark, stations, STATIONS_SCHEMA),
    )
    assert [row.cluster for row in sorted(assignments_df.collect())] == clusters
