"""Tests for matching catalog files into jobs, covering boundary conditions and large inputs."""

from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from orbitloom.analytics import planning
from orbitloom.operators import matching
from orbitloom.operators.reach import (
    aggregate_ranges_per_span,
    aggregate_spans_per_range,
)
from orbitloom.queries import all_queries, planning_sql
from orbitloom.schemas import CATALOG_SCHEMA, PROFILES_SCHEMA
from tests import samples
from tests.samples import DAY, HOUR, MIDNIGHT, catalog_row
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    table_to_rows,
    count_rows_per_task,
    write_dataset,
)

LAST_SECOND = MIDNIGHT + DAY - 1


def _generate_catalog_df(
    spark,
    num_files: int,
    file_type: str,
    start: int | str,
    end: int | str,
    name_expr: str = "id || '.dat'",
):
    columns = (
        f"{name_expr} AS name",
        f"'{file_type}' AS type",
        f"'/{file_type}/' || id AS path",
    )
    return spark.range(num_files, numPartitions=1).selectExpr(
        *columns, f"int({start}) time_start", f"int({end}) time_end"
    )


def _match_jobs_brute_force(catalog):
    rows_by_type = (
        [row for row in catalog if row[1] == file_type]
        for file_type in ("obs", "rinex", "clk", "sp3", "ionex")
    )
    for obs, nav, clk, sp3, ionex in product(*rows_by_type):
        start = max(obs[3], nav[3])
        end = min(obs[4], nav[4])
        is_paired = obs[3] >= nav[3] and abs(obs[4] - nav[4]) < HOUR
        if is_paired and clk[3] == sp3[3] == ionex[3] <= start and end <= ionex[4]:
            yield obs[0], nav[2], obs[2], clk[2], sp3[2], ionex[2], start, end


def test_pairing_and_containment_boundaries(spark):
    observations = {
        "exact": (MIDNIGHT, LAST_SECOND),
        "starts early": (MIDNIGHT - 1, LAST_SECOND),
        "ends 3599 before": (MIDNIGHT, LAST_SECOND - 3599),
        "ends 3600 before": (MIDNIGHT, LAST_SECOND - 3600),
        "ends 3599 after": (MIDNIGHT, LAST_SECOND + 3599),
        "ends 3600 after": (MIDNIGHT, LAST_SECOND + 3600),
        "wholly on the next day": (LAST_SECOND + 2, LAST_SECOND + 1600),
        "no end": (MIDNIGHT, None),
    }
    rows = samples.products() + [
        catalog_row(name, "obs", *span) for name, span in observations.items()
    ]
    expected = [
        ("exact", MIDNIGHT, LAST_SECOND),
        ("ends 3599 before", MIDNIGHT, LAST_SECOND - 3599),
        ("ends 3599 after", MIDNIGHT, LAST_SECOND),
        ("wholly on the next day", LAST_SECOND + 2, LAST_SECOND),
    ]
    assert_rows(
        matching.job_inputs(create_df(spark, rows, CATALOG_SCHEMA)).select(
            "name", *matching.WINDOW_COLUMNS
        ),
        expected,
    )


def test_job_inputs_match_brute_force_for_long_and_inverted_spans(spark):
    rng = Random(1)

    def generate_timestamp(offsets):
        return rng.randrange(-2, 3) * DAY + rng.choice(offsets)

    file_counts = {"obs": 40, "rinex": 20, "clk": 6, "sp3": 6, "ionex": 12}
    catalog = [
        catalog_row(
            f"{i}.{file_type}",
            file_type,
            generate_timestamp([0, -1, 9] if num_files > 12 else [0]),
            generate_timestamp([-HOUR, -1, 0, HOUR - 1]),
        )
        for file_type, num_files in file_counts.items()
        for i in range(num_files)
    ]
    expected = list(_match_jobs_brute_force(catalog))
    assert sum(start > end + DAY for *_, start, end in expected) > 50
    assert_rows(
        matching.job_inputs(create_df(spark, catalog, CATALOG_SCHEMA)), expected
    )


def test_avoids_pairwise_comparison_of_non_matching_files_with_same_end_time(spark):
    """A pairwise comparison of these files would take 10^10 steps."""
    catalog_df = (
        _generate_catalog_df(spark, 100_000, "obs", MIDNIGHT, LAST_SECOND)
        .union(
            _generate_catalog_df(spark, 100_000, "rinex", MIDNIGHT + 16, LAST_SECOND)
        )
        .union(create_df(spark, samples.products(), CATALOG_SCHEMA))
    )
    assert matching.job_inputs(catalog_df).count() == 100_000


def test_range_aggregations_match_brute_force(spark):
    rng = Random(2)
    spans = [
        (rng.randrange(9), rng.randrange(-5_000, 5_000), rng.randrange(99))
        for _ in range(300)
    ]
    first_ends = [
        end + rng.choice([-1, 0, 1]) - rng.choice([0, 7_198]) for _, end, _ in spans
    ]
    ranges = [
        (rng.randrange(9), first_end, first_end + rng.choice([0, 1, 4_095, 7_198]), 1)
        for first_end in first_ends
    ]
    matches = {
        r: [s for s in spans if s[0] <= r[0] and r[1] <= s[1] <= r[2]] for r in ranges
    }
    spans_df = create_df(spark, spans, "start INT, end INT, weight BIGINT")
    ranges_df = create_df(
        spark, matches, "start INT, first_end BIGINT, last_end BIGINT, ranges BIGINT"
    )

    expected_per_range = [
        (*r, sum(s[2] for s in matched_spans))
        for r, matched_spans in matches.items()
        if matched_spans
    ]
    assert_rows(
        aggregate_spans_per_range(ranges_df, spans_df, {"weight": F.sum}),
        expected_per_range,
    )
    expected_per_span = [
        (*s, count)
        for s in spans
        if (count := sum(s in matched_spans for matched_spans in matches.values()))
    ]
    assert_rows(
        aggregate_ranges_per_span(spans_df, ranges_df, {"ranges": F.sum}),
        expected_per_span,
    )


@pytest.mark.parametrize(
    "name",
    ["plan_counts", "best_job_inputs", "job_input_staging", "result_name_collisions"],
)
def test_reports_match_sql_when_paths_have_multiple_spans(spark, tmp_path, name):
    rng, catalog = Random(3), []
    for file_type, num_files in {
        "obs": 90,
        "rinex": 60,
        "clk": 5,
        "sp3": 5,
        "ionex": 9,
    }.items():
        for i in range(num_files):
            start = rng.choice(
                [0, 10, DAY - 900, DAY + 60] if num_files > 9 else [0, 10]
            )
            end = DAY + rng.choice([-HOUR, -900, -1, 0, 1, 60, HOUR - 1])
            path = f"/{file_type}/{rng.choice([i, i, 'a', 'b'])}"
            catalog += [
                (rng.choice(["x.24o", "y.24o"]), file_type, path, start, end)
            ] * rng.choice([1, 1, 2])
    data_dir = write_dataset(
        tmp_path, gnss_files=catalog, profiles=[("a.conf", ""), ("b.conf", "")]
    )
    assert assert_matches_sql(
        all_queries()[name](spark, data_dir),
        getattr(planning_sql, name.upper()),
        data_dir,
    )


@pytest.fixture(params=["equal spans", "distinct spans"])
def crowded_day(request, spark):
    """Build a skewed catalog: one product set, 100,000 obs and 100,000 nav files (10^10 job inputs, too many to materialise)."""
    step = int(request.param == "distinct spans")
    offset_expr = f"{step} * (id % 100)"
    end_expr = f"{LAST_SECOND} - {step} * (id DIV 100 % 100)"
    return (
        _generate_catalog_df(
            spark,
            100_000,
            "obs",
            f"{MIDNIGHT} + {offset_expr}",
            end_expr,
            "'rover.obs'",
        )
        .union(
            _generate_catalog_df(
                spark, 99_999, "rinex", f"{MIDNIGHT} - {offset_expr}", end_expr
            )
        )
        .union(create_df(spark, samples.products(), CATALOG_SCHEMA))
    )


@pytest.fixture
def profile(spark):
    return create_df(spark, [("a.conf", "")], PROFILES_SCHEMA)


def test_plan_counts_on_skewed_catalog_with_duplicate_products(spark, crowded_day):
    catalog_df = crowded_day.union(
        create_df(spark, samples.products()[1:] * 99, CATALOG_SCHEMA)
    )
    counts_df = planning.plan_counts(
        catalog_df, create_df(spark, [("a.conf", ""), ("b.conf", "")], PROFILES_SCHEMA)
    )
    assert table_to_rows(counts_df) == [
        (10**6, 10**10, 0, 10**16, 0, 2, 2 * 10**16, 16)
    ]


def test_best_job_inputs_on_skewed_catalog(crowded_day):
    best_inputs_df = (
        planning.best_job_inputs(crowded_day).groupBy("nav_path", "candidates").count()
    )
    assert table_to_rows(best_inputs_df) == [("/rinex/0", 100_000, 100_000)]


def test_input_staging_on_skewed_catalog(crowded_day, profile):
    staging_df = (
        planning.plan_input_staging(crowded_day, profile)
        .groupBy("role", "jobs", "observations")
        .count()
    )
    product_rows = [(role, 10**10, 100_000, 1) for role in ("clk", "sp3", "ionex")]
    assert_rows(
        staging_df,
        [
            ("obs", 100_000, 1, 100_000),
            ("nav", 100_000, 100_000, 100_000),
            *product_rows,
        ],
    )


def test_result_name_collisions_on_skewed_catalog(crowded_day, profile):
    collisions_df = planning.result_name_collisions(crowded_day, profile)
    assert table_to_rows(collisions_df) == [
        ("rover_a.conf", 10**10, 10**10, 100_000, MIDNIGHT, LAST_SECOND)
    ]


def test_new_job_inputs_are_computed_incrementally_on_skewed_catalog(
    spark, crowded_day
):
    new_rows = [
        catalog_row(f"new.{file_type}", file_type, MIDNIGHT, LAST_SECOND)
        for file_type in ("obs", "rinex")
    ]
    cause_counts_df = (
        planning.find_new_job_inputs(
            create_df(spark, new_rows, CATALOG_SCHEMA), crowded_day
        )
        .groupBy("cause")
        .count()
    )
    assert_rows(
        cause_counts_df, [("new_observation", 100_001), ("late_product", 100_000)]
    )


def test_rover_pairs_avoids_skew_for_identical_spans(spark):
    observations_df = _generate_catalog_df(spark, 8_000, "obs", MIDNIGHT, LAST_SECOND)
    rows_per_task = count_rows_per_task(
        matching.rover_pairs(
            observations_df.union(
                _generate_catalog_df(spark, 100, "rinex", MIDNIGHT, LAST_SECOND)
            )
        )
    )
    assert sum(rows_per_task) == 800_000
    assert max(rows_per_task) < 0.3 * sum(rows_per_task)


def test_rover_pairs_avoids_skew_for_spans_ending_in_same_hour(spark):
    observations_df = _generate_catalog_df(
        spark, 60_000, "obs", f"{MIDNIGHT} + id", LAST_SECOND
    )
    rows_per_task = count_rows_per_task(
        matching.rover_pairs(
            observations_df.union(
                _generate_catalog_df(spark, 5, "rinex", "id", LAST_SECOND)
            )
        )
    )
    assert sum(rows_per_task) == 300_000
    assert max(rows_per_task) < 0.4 * sum(rows_per_task)


def test_product_sets_avoids_skew_for_duplicate_products(spark):
    rows_per_task = count_rows_per_task(
        matching.product_sets(
            create_df(spark, samples.products() * 250, CATALOG_SCHEMA)
        )
    )
    assert sum(rows_per_task) == 250**3
    assert max(rows_per_task) < 0.4 * sum(rows_per_task)


def test_containment_join_avoids_skew_for_windows_on_same_day(strained):
    windows_df = strained.range(20_000, numPartitions=1).selectExpr(
        "id AS opens", "id + 5 AS closes"
    )
    product_sets_df = strained.range(10).selectExpr(
        "0 AS sat_time_start", "30000 + id AS sat_time_end"
    )
    rows_per_task = count_rows_per_task(
        matching.containment_join(windows_df, "opens", "closes", product_sets_df)
    )
    assert sum(rows_per_task) == 200_000
    assert max(rows_per_task) < 0.4 * sum(rows_per_task)


def test_rover_pairs_by_stem_avoids_skew_for_single_stem(spark):
    observations_df = _generate_catalog_df(
        spark, 60_000, "obs", "id", "id + 1", "'rover.obs'"
    )
    catalog_df = observations_df.union(
        _generate_catalog_df(spark, 5, "rinex", MIDNIGHT, LAST_SECOND, "'rover.nav'")
    )
    rows_per_task = count_rows_per_task(matching.rover_pairs_by_stem(catalog_df))
    assert sum(rows_per_task) == 300_000
    assert max(rows_per_task) < 0.4 * sum(rows_per_task)
