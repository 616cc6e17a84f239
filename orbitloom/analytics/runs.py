"""Reports on recorded solver runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, try_divide

from orbitloom.functions.solutions import is_solution_line, extract_last_error
from orbitloom.functions.times import MICROS_PER_SECOND
from orbitloom.operators.quantiles import median, summarise
from orbitloom.operators.skew import lookup_join

# A run is a straggler if its duration exceeds this multiple of the median for its batch and profile.
STRAGGLER_FACTOR = 3

_JOB_KEYS = ["obs_path", "config"]


def find_solver_failures(runs: DataFrame) -> DataFrame:
    """Return `lost`, `killed` and `failed` attempts, with their last error and whether a later attempt succeeded."""
    successes = (
        runs.filter("exit_code = 0")
        .groupBy(_JOB_KEYS)
        .agg(F.max("started_at").alias("last_success"))
    )
    failures = runs.filter("NOT exit_code <=> 0").withColumn(
        "message", extract_last_error("console")
    )
    return lookup_join(failures, successes, _JOB_KEYS, "left").selectExpr(
        "run_id",
        *_JOB_KEYS,
        "host",
        "exit_code",
        "CASE WHEN exit_code IS NULL THEN 'lost' WHEN exit_code < 0 THEN 'killed' ELSE 'failed' END AS status",
        "message",
        "(last_success > started_at) IS TRUE AS recovered",
    )


def compute_run_metrics(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute attempts, successes, result rows, solver time, wall time and speedup for each batch."""
    rows_per_run = lines.groupBy("run_id").agg(
        count_if(is_solution_line("line")).alias("solutions")
    )
    return (
        runs.join(rows_per_run, "run_id", "left")
        .selectExpr(
            "*",
            "unix_micros(started_at) AS start",
            "coalesce(run_seconds, 0) AS seconds",
        )
        .groupBy("batch_id")
        .agg(
            expr("count(*) AS attempts"),
            expr("count_if(exit_code = 0) AS successes"),
            expr("sum(if(exit_code = 0, coalesce(solutions, 0), 0)) AS result_rows"),
            expr("sum(if(exit_code = 0, seconds, 0)) AS solver_seconds"),
            expr("min(start) AS first_start"),
            # Keep the last run's start and duration separate; their sum as a double loses microsecond precision.
            expr(
                f"max(struct(start / {MICROS_PER_SECOND} + seconds, start, seconds)) AS last"
            ),
        )
        .selectExpr(
            "* EXCEPT (first_start, last)",
            f"(last.start - first_start) / {MICROS_PER_SECOND} + last.seconds AS wall_seconds",
        )
        .selectExpr(
            "*", "if(wall_seconds > 0, solver_seconds / wall_seconds, NULL) AS speedup"
        )
    )


def find_solver_stragglers(runs: DataFrame) -> DataFrame:
    """Return successful runs that took over `STRAGGLER_FACTOR` times the median for their batch and profile."""
    group_keys = ["batch_id", "config"]
    durations = runs.filter("exit_code = 0 AND run_seconds IS NOT NULL").select(
        "run_id", *group_keys, "host", "run_seconds"
    )
    medians = summarise(
        durations.select(*group_keys, "run_seconds"),
        group_keys,
        {"median_seconds": median("run_seconds")},
    )
    return (
        lookup_join(durations, medians.filter("median_seconds > 0"), group_keys)
        .filter(f"run_seconds > {STRAGGLER_FACTOR} * median_seconds")
        .selectExpr(
            *durations.columns,
            "median_seconds",
            "run_seconds / median_seconds AS slowdown",
        )
    )


def compute_wasted_solver_time(runs: DataFrame) -> DataFrame:
    """Break down solver time into useful, repeated and failed seconds for each batch and profile.

    Only the first success for an observation file and profile counts as useful. The remaining time could be
    saved by skipping completed jobs and validating risky ones up front.
    """
    attempt_order = struct("started_at", "run_id")
    first_successes = (
        runs.filter("exit_code = 0")
        .groupBy(_JOB_KEYS)
        .agg(F.min(attempt_order)["run_id"].alias("first_success"))
    )
    category_sql = "CASE WHEN run_id = first_success THEN 'useful' WHEN exit_code = 0 THEN 'repeated' ELSE 'failed' END"
    duration_aggs = (
        expr(
            f"sum(if(use = '{category}', coalesce(run_seconds, 0), 0)) AS {category}_seconds"
        )
        for category in ("useful", "repeated", "failed")
    )
    wasted_seconds = expr("repeated_seconds + failed_seconds")
    return (
        lookup_join(runs, first_successes, _JOB_KEYS, "left")
        .withColumn("use", expr(category_sql))
        .groupBy("batch_id", "config")
        .agg(count("*").alias("attempts"), *duration_aggs)
        .withColumn(
            "wasted_share",
            try_divide(wasted_seconds, wasted_seconds + col("useful_seconds")),
        )
    )
