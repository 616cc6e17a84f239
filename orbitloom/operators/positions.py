"""Parse the solver's text output into typed positions and identify malformed lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, size, struct, when

from orbitloom.functions import solutions
from orbitloom.functions.names import result_name
from orbitloom.schemas import POSITIONS_SCHEMA


def _singleton_array_if(condition: Column, value: Column) -> Column:
    """Return `[value]` if `condition` holds, else null. Unlike `where`, exploding it filters without predicate pushdown."""
    return when(condition, array(value))


def parse_solutions(lines: DataFrame) -> DataFrame:
    """Keep the rows whose `line` is a valid solution, and replace it with `timestamp` and the 13 numeric columns."""
    other_columns = [name for name in lines.columns if name != "line"]
    tokens = explode(
        _singleton_array_if(
            solutions.is_solution_line("line"), solutions.split_tokens("line")
        )
    )
    return lines.select(*other_columns, tokens.alias("tokens")).select(
        *other_columns, *solutions.parse_solution_columns("tokens")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Keep the rows whose `line` looks like data but is not a valid solution, and add `tokens` and `reason`."""
    is_rejected = solutions.is_data_line("line") & ~solutions.is_solution_line("line")
    parse_error = struct(
        size(solutions.split_tokens("line")).alias("tokens"),
        solutions.classify_parse_error("line").alias("reason"),
    )
    return lines.select("*", inline(_singleton_array_if(is_rejected, parse_error)))


def get_latest_runs(runs: DataFrame, *columns: str) -> DataFrame:
    """Return `started_at`, `run_id` and `columns` of the latest run for each `obs_path` and `config`."""
    latest = F.max(struct("started_at", "run_id", *columns)).alias("latest")
    return (
        runs.groupBy("obs_path", "config")
        .agg(latest)
        .select("obs_path", "config", "latest.*")
    )


def extract_run_positions(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Extract positions from the output of successful runs, with their source `run_id` and `line_no`."""
    result_names = runs.filter("exit_code = 0").select(
        "run_id", result_name("name", "config").alias("name")
    )
    return parse_solutions(lines.join(result_names, "run_id")).select(
        "run_id", "line_no", *POSITIONS_SCHEMA.names
    )


def extract_latest_run_positions(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Extract positions from the latest successful run of each observation file and profile."""
    return extract_run_positions(
        lines, get_latest_runs(runs.filter("exit_code = 0"), "name", "exit_code")
    )
