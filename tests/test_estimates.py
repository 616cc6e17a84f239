"""Tests that approximate counts and percentiles stay within their documented error bounds."""

import math

import pytest
from orbitloom.queries.positions import approx_error_percentiles
from orbitloom.queries.positions_sql import SORTED_DAILY_ERRORS
from tests.support import table_to_rows, run_sql


@pytest.mark.parametrize("dataset", ["generated", "awkward", "empty"])
def test_approx_error_percentiles_are_within_rank_tolerance(spark, datasets, dataset):
    exact_rows = sorted(table_to_rows(run_sql(SORTED_DAILY_ERRORS, datasets[dataset])))
    approx_rows = sorted(
        table_to_rows(approx_error_percentiles(spark, datasets[dataset]))
    )
    for row, (profile, day, errors) in zip(approx_rows, exact_rows, strict=True):
        assert row[:3] == (profile, day, len(errors))
        for estimate, quantile in zip(row[3:], (0.5, 0.95, 0.99), strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * len(errors)))
            max_rank = min(len(errors), math.ceil((quantile + 0.005) * len(errors)))
            assert (
                errors[min_rank - 1] - 1e-6 <= estimate <= errors[max_rank - 1] + 1e-6
            )
