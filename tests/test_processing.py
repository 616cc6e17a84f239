"""Tests for the processing job using recorded solver runs: results, side outputs, reporting and restarts."""

from dataclasses import replace

import pytest

from orbitloom.operators.matching import job_inputs, filter_observed_since
from orbitloom.queries.processing import deliveries_to_results, stage_timings
from orbitloom.queries.processing_sql import RESULT_SUMMARIES
from orbitloom.schemas import PROFILES_SCHEMA
from tests.expected import rows_added_by_ingest
from tests.samples import MIDNIGHT, daily_observation, solution_line
from tests.support import (
    assert_matches_sql,
    create_df,
    get_generated_dataset_dir,
    read_rows,
    table_to_rows,
    stop,
    write_dataset,
)

TWICE, FAILS, LOST, UNTRIED = (
    daily_observation(f"{name}.24o") for name in ("twice", "fails", "lost", "untried")
)
EXPECTED_RESULTS = [
    ("twice_PPP.conf", time, 2.0) for time in (MIDNIGHT, MIDNIGHT + 30)
] * 2


@pytest.fixture
def profiles(spark):
    return create_df(spark, [("PPP.conf", "")], PROFILES_SCHEMA)


def _read_stored_results(warehouse):
    return warehouse.results.read().select("name", "timestamp", "height")


@pytest.mark.parametrize("dataset", ["generated", "awkward"])
def test_ingest_then_process_matches_sql_on_updated_catalog(
    spark, datasets, dataset, tmp_path
):
    data_dir = datasets[dataset]
    tables = {
        name: read_rows(data_dir, name)
        for name in ("gnss_files", "profiles", "solver_runs", "solver_lines")
    }
    tables["gnss_files"] += rows_added_by_ingest(data_dir, tmp_path / "ingest")
    updated_data_dir = write_dataset(tmp_path, **tables)
    assert (
        assert_matches_sql(
            deliveries_to_results(spark, data_dir), RESULT_SUMMARIES, updated_data_dir
        )
        > 0
    )


def test_stage_timings_are_ordered_and_sum_to_at_most_total(spark):
    timings = sorted(
        table_to_rows(stage_timings(spark, get_generated_dataset_dir("sf0.001")))
    )
    expected_stages = {
        "ingest": [
            "unpack",
            "detect",
            "look_up",
            "land",
            "quarantine",
            "insert",
            "total",
        ],
        "processing": ["plan", "compute", "save", "total"],
    }
    for job, stages in expected_stages.items():
        seconds_by_stage = {
            stage: seconds for job_name, _, stage, seconds in timings if job_name == job
        }
        assert list(seconds_by_stage) == stages
        assert (
            0
            < sum(seconds_by_stage[stage] for stage in stages[:-1])
            <= seconds_by_stage["total"]
        )
