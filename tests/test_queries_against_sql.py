"""Tests that every query with a SQL equivalent matches DuckDB's results and has a scalable physical plan."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from orbitloom.queries import (
    all_queries,
    catalog_sql,
    ingest_sql,
    planning_sql,
    positions_sql,
    processing_sql,
    streams_sql,
)
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = all_queries()
SQL = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (ingest_sql, catalog_sql, planning_sql, processing_sql, positions_sql)
    if hasattr(module, name.upper())
} | {
    "stream_ingest_files": ingest_sql.NEW_CATALOG_ROWS,
    "stream_job_inputs": planning_sql.DISTINCT_JOB_INPUTS,
    "stream_parse_positions": processing_sql.PARSE_POSITIONS,
    "stream_hourly_quality": streams_sql.HOURLY_QUALITY,
    "stream_latest_positions": streams_sql.LATEST_POSITIONS,
    "stream_tracking_sessions": streams_sql.TRACKING_SESSIONS,
    "stream_displacement_alerts": streams_sql.DISPLACEMENT_ALERTS,
    "stream_solver_health": streams_sql.SOLVER_HEALTH,
}

# Maps each case to (Spark session fixture name, dataset name).
CASES = {
    "generated": ("spark", "generated"),
    "awkward": ("spark", "awkward"),
    "strained": ("strained", "awkward"),
    "empty": ("spark", "empty"),
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def _compare_query_with_sql(name: str, session, data_dir: str) -> tuple[int, str]:
    result_df = QUERIES[name](session, data_dir)
    return assert_matches_sql(result_df, SQL[name], data_dir), get_physical_plan(
        result_df
    )


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest, datasets
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single small query uses only one core."""
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    pool, futures = ThreadPoolExecutor(6), {}
    for name, case in ((params["name"], params["case"]) for params in selected_params):
        session, dataset = CASES[case]
        futures[name, case] = pool.submit(
            _compare_query_with_sql,
            name,
            request.getfixturevalue(session),
            datasets[dataset],
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("case", CASES)
def test_query_matches_sql(comparisons, name, case):
    row_count, plan = comparisons[name, case].result()
    assert row_count or case == "empty", "the dataset gives the query nothing to find"
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
