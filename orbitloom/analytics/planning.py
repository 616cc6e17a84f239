"""Planning reports for a processing run, computed without executing it or enumerating its jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from orbitloom.functions.names import local_name, result_name
from orbitloom.operators import matching
from orbitloom.operators.jobs import (
    JOBS_PER_WORK_UNIT,
    under_profiles,
    with_own_ionosphere,
)
from orbitloom.operators.profiles import usable_profiles
from orbitloom.operators.skew import lookup_join
from orbitloom.operators.tallies import (
    FileJobCounts,
    count_product_sets,
    count_matches_by_span,
)
from orbitloom.sources.scratch import Steps, materialise

DEFAULT_SLOTS = 16

_SPAN_COLUMNS = ["time_start", "time_end"]
_IS_JOB = "sat_time_start IS NOT NULL"


def _get_observation_paths(catalog: DataFrame) -> DataFrame:
    return catalog.filter("type = 'obs'").selectExpr("path AS obs_path", *_SPAN_COLUMNS)


def _get_usable_configs(profiles: DataFrame) -> DataFrame:
    return usable_profiles(profiles.select("config"))


def plan_counts(
    catalog: DataFrame, profiles: DataFrame, slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Return one row with each planning stage's row count and the number of work units for `slots` parallel tasks."""
    stage_conditions = {
        "rover_pairs": f"NOT {_IS_JOB}",
        "inverted_pairs": f"inverted AND NOT {_IS_JOB}",
        "job_inputs": _IS_JOB,
        "inverted_inputs": f"inverted AND {_IS_JOB}",
    }
    counts = count_product_sets(catalog).selectExpr("set_copies AS product_sets")
    for stage_counts in (
        count_matches_by_span(catalog).selectExpr(
            *(
                f"if({condition}, copies, 0) AS {name}"
                for name, condition in stage_conditions.items()
            )
        ),
        _get_usable_configs(profiles).selectExpr("1L AS profiles"),
    ):
        counts = counts.unionByName(stage_counts, allowMissingColumns=True)
    return (
        counts.selectExpr(
            *(f"coalesce(sum({name}), 0) AS {name}" for name in counts.columns)
        )
        .selectExpr("*", "job_inputs * profiles AS jobs")
        .selectExpr(
            "*",
            f"if(jobs = 0, {slots}, least({slots}, jobs DIV {JOBS_PER_WORK_UNIT} + 1)) AS work_units",
        )
    )


def get_profile_texts(catalog: DataFrame, localised_profiles: DataFrame) -> DataFrame:
    """Return the distinct job profile texts, one per observation file, ionosphere file and profile."""
    matched_spans = (
        count_matches_by_span(catalog)
        .filter(_IS_JOB)
        .select(*_SPAN_COLUMNS, *matching.SET_SPAN_COLUMNS)
        .distinct()
    )
    ionex_files = (
        catalog.filter("type = 'ionex'")
        .select("path", *_SPAN_COLUMNS)
        .distinct()
        .toDF("ionex_path", *matching.SET_SPAN_COLUMNS)
    )
    pairs = lookup_join(
        _get_observation_paths(catalog),
        lookup_join(matched_spans, ionex_files, matching.SET_SPAN_COLUMNS),
        _SPAN_COLUMNS,
    )
    jobs = under_profiles(
        pairs.select("obs_path", "ionex_path").distinct(),
        localised_profiles.select("config", "content"),
    )
    return with_own_ionosphere(jobs)


def plan_input_staging(catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the files to stage on workers, each with its job count and a flag for local name collisions."""
    job_count = (col("copies") * _get_usable_configs(profiles).count()).alias("jobs")
    file_usage = FileJobCounts(catalog).uses()
    required_files = file_usage.select(
        "path",
        "role",
        local_name("path").alias("local_name"),
        job_count,
        "observations",
    )
    required_files = materialise(required_files.filter("jobs > 0"))
    collision_flags = required_files.groupBy("local_name").agg(
        expr("min(path) != max(path) AS name_clash")
    )
    return lookup_join(required_files, collision_flags, ["local_name"]).select(
        *required_files.columns, "name_clash"
    )


def find_pending_jobs(
    catalog: DataFrame, profiles: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return planned (observation file, profile) pairs that have no successful run, with their latest attempt."""
    matched_spans = (
        count_matches_by_span(catalog).filter(_IS_JOB).select(*_SPAN_COLUMNS).distinct()
    )
    planned_paths = (
        lookup_join(
            _get_observation_paths(catalog), matched_spans, _SPAN_COLUMNS, "left_semi"
        )
        .select("obs_path")
        .distinct()
    )
    run_history = runs.groupBy("obs_path", "config").agg(
        expr("count(*) AS attempts"),
        expr("bool_or(exit_code = 0) AS solved"),
        expr("max(struct(started_at, run_id, exit_code)) AS last"),
    )
    return (
        under_profiles(planned_paths, _get_usable_configs(profiles))
        .join(run_history, ["obs_path", "config"], "left")
        .filter("solved IS NOT TRUE")
        .selectExpr(
            "obs_path",
            "config",
            "coalesce(attempts, 0) AS attempts",
            "last.run_id AS last_run_id",
            "last.exit_code AS last_exit_code",
        )
    )


def best_job_inputs(catalog: DataFrame) -> DataFrame:
    """Return the input set with the longest window for each observation file, and the number of `candidates`.

    Ties are broken by path. Inverted windows (start after end) are excluded.
    """
    sort_key = """struct(
        bigint(rover_time_start) - rover_time_end AS shortness,
        nav_path, clk_path, sp3_path, ionex_path, name, rover_time_start, rover_time_end)"""
    return (
        FileJobCounts(catalog)
        .by_observation()
        .filter("rover_time_start <= rover_time_end")
        .groupBy("obs_path")
        .agg(expr(f"min({sort_key}) AS best"), expr("sum(inputs) AS candidates"))
        .select("obs_path", "best.*", "candidates")
        .select(*matching.JOB_INPUT_COLUMNS, "candidates")
    )


def find_new_job_inputs(new_entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the job inputs that result from adding `new_entries` to the catalog, each with its `cause`.

    The cause is `new_observation`, or `late_product` if the observation file was already in the catalog.
    """
    steps = Steps(catalog.sparkSession)
    existing_entries = steps.materialise(catalog.distinct())
    causes = (
        _get_observation_paths(existing_entries)
        .selectExpr("obs_path", "'late_product' AS cause")
        .distinct()
    )
    new_inputs = lookup_join(
        matching.new_job_inputs(
            steps.materialise(new_entries), existing_entries, steps
        ),
        causes,
        ["obs_path"],
        "left",
    )
    return new_inputs.selectExpr(
        *matching.JOB_INPUT_COLUMNS, "coalesce(cause, 'new_observation') AS cause"
    )


def find_unplanned_observations(catalog: DataFrame) -> DataFrame:
    """Return observation files that have no job, with the reason: `no_time`, `no_navigation` or `no_products`."""
    match_status = (
        count_matches_by_span(catalog)
        .groupBy(*_SPAN_COLUMNS)
        .agg(expr(f"bool_or({_IS_JOB}) AS planned"))
    )
    reason = """CASE
        WHEN time_start IS NULL OR time_end IS NULL THEN 'no_time'
        WHEN planned IS NULL THEN 'no_navigation'
        ELSE 'no_products' END"""
    return (
        lookup_join(catalog.filter("type = 'obs'"), match_status, _SPAN_COLUMNS, "left")
        .filter("planned IS NOT TRUE")
        .selectExpr("name", "path", *_SPAN_COLUMNS, f"{reason} AS reason")
        .distinct()
    )


def result_name_collisions(catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the result names under which more than one job would store its positions."""
    return (
        under_profiles(
            FileJobCounts(catalog).by_observation(), _get_usable_configs(profiles)
        )
        .groupBy(result_name("name", "config").alias("result_name"))
        .agg(
            expr("sum(copies) AS jobs"),
            expr("sum(inputs) AS distinct_jobs"),
            expr("count(DISTINCT obs_path) AS observation_files"),
            expr("min(rover_time_start) AS first_start"),
            expr("max(rover_time_end) AS last_end"),
        )
        .filter("jobs > 1")
    )
