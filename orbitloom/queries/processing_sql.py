"""DuckDB SQL equivalents of the processing queries."""

from orbitloom.queries.planning_sql import (
    ARGV,
    BEST_JOB_INPUTS,
    CONFIGS,
    JOBS,
    RESULT_NAME,
)
from orbitloom.schemas import SOLUTION_COLUMNS

_VALUES = ", ".join(SOLUTION_COLUMNS)

# Tokenised data lines with their rejection reason (NULL for valid lines).
_DATA_LINES = r"""
SELECT *, CASE
    WHEN len(token) != 15 THEN 'token_count'
    WHEN NOT regexp_full_match(token[1] || ' ' || token[2], '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d\.\d{1,6}')
        OR moment IS NULL OR year(moment) < 1 THEN 'bad_time'
    WHEN NOT list_bool_and([
        regexp_full_match(lower(t), '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)') FOR t IN token[3:]
    ]) THEN 'bad_number' END AS reason
FROM (
    SELECT *, regexp_extract_all(line, '[^ \t\r\n\v\f]+') AS token,
        try_strptime(token[1] || ' ' || token[2][:8], '%Y/%m/%d %H:%M:%S') AS moment
    FROM solver_lines
    WHERE length(line) > 1 AND line[1] != '%'
)
"""

_SOLUTIONS = f"""
SELECT run_id, line_no, epoch(moment)::BIGINT AS timestamp,
    {", ".join(f"token[{index}]::DOUBLE AS {name}" for index, name in enumerate(SOLUTION_COLUMNS, start=3))}
FROM ({_DATA_LINES})
WHERE reason IS NULL
"""

_IS_LAST = "row_number() OVER (PARTITION BY obs_path, config ORDER BY started_at DESC, run_id DESC) = 1"
_LAST_RUNS = (
    f"SELECT run_id, obs_path, config, exit_code FROM solver_runs QUALIFY {_IS_LAST}"
)

PARSE_POSITIONS = f"""
SELECT run_id, line_no, {RESULT_NAME} AS name, timestamp, {_VALUES}
FROM ({_SOLUTIONS}) JOIN solver_runs USING (run_id)
WHERE exit_code = 0
"""

REJECTED_POSITION_LINES = f"""
SELECT run_id, line_no, line, len(token)::INT AS tokens, reason FROM ({_DATA_LINES}) WHERE reason IS NOT NULL
"""

PROCESS_CATALOG = f"""
SELECT {RESULT_NAME} AS name, timestamp, {_VALUES}
FROM ({JOBS}) JOIN ({_LAST_RUNS}) USING (obs_path, config) JOIN ({_SOLUTIONS}) USING (run_id)
WHERE exit_code = 0
"""

# Matches `deliveries_to_results` provided `gnss_files` already contains all deliveries, as SQL can't extract archives.
RESULT_SUMMARIES = f"""
SELECT name, count(*) AS result_rows, count(DISTINCT timestamp) AS solved_seconds,
    min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM ({PROCESS_CATALOG})
GROUP BY name
"""

PROCESS_BEST_INPUTS = f"""
SELECT {RESULT_NAME} AS name, timestamp, {_VALUES}
FROM ({BEST_JOB_INPUTS}) JOIN ({_LAST_RUNS}) USING (obs_path) JOIN ({_SOLUTIONS}) USING (run_id)
WHERE exit_code = 0 AND config IN ({CONFIGS})
"""

PROCESS_RESUME = f"""
SELECT obs_path, config, count(*) AS jobs,
    CASE WHEN run_id IS NULL THEN 'unrecorded' WHEN exit_code = 0 THEN 'ok' ELSE 'failed' END AS status,
    coalesce(sum(solutions) FILTER (exit_code = 0), 0)::BIGINT AS result_rows
FROM ({JOBS})
LEFT JOIN ({_LAST_RUNS}) USING (obs_path, config)
LEFT JOIN (SELECT run_id, count(*) AS solutions FROM ({_SOLUTIONS}) GROUP BY ALL) USING (run_id)
GROUP BY ALL
"""

MERGE_RESULTS = f"""
WITH new AS (
    SELECT * EXCLUDE (run_id, line_no)
    FROM ({PARSE_POSITIONS})
    WHERE run_id IN (SELECT run_id FROM solver_runs WHERE exit_code = 0 QUALIFY {_IS_LAST})
)
SELECT *, false AS is_new FROM stored_positions ANTI JOIN new USING (name, timestamp)
UNION ALL
SELECT *, true FROM new
"""

MERGE_OUTPUT_FILES = f"""
WITH output_lines AS (
    SELECT file_id AS run_id, 0 AS line_no, unnest(string_split(content, chr(10))) AS line
    FROM solver_outputs
    WHERE ends_with(path, '.pos')
), new AS (
    SELECT left(split_part(path, '/', -1), -4) || '.conf' AS name, timestamp, {_VALUES}
    FROM ({_SOLUTIONS.replace("solver_lines", "output_lines")}) JOIN solver_outputs ON run_id = file_id
)
SELECT *, false AS is_new FROM stored_positions ANTI JOIN new USING (name, timestamp)
UNION ALL
SELECT *, true FROM new
"""

RESULTS_TAKEOVER = f"""
SELECT name, coalesce(sum(old), 0)::BIGINT AS rows_before, coalesce(sum(new), 0)::BIGINT AS rows_after,
    count(*) - count(new) AS seconds_lost, count(*) - count(old) AS seconds_gained, count(old + new) AS seconds_kept
FROM (SELECT name, timestamp, count(*) AS old FROM stored_positions GROUP BY ALL)
FULL JOIN (SELECT name, timestamp, count(*) AS new FROM ({PROCESS_CATALOG}) GROUP BY ALL) USING (name, timestamp)
GROUP BY name
"""

JOB_JOURNAL = f"""
SELECT name, nav_path, obs_path, clk_path, sp3_path, ionex_path, config, {ARGV} AS argv,
    CASE WHEN run_id IS NULL THEN 'unrecorded' WHEN exit_code = 0 THEN 'ok' ELSE 'failed' END AS status, exit_code,
    if(status = 'ok', run_seconds, NULL) AS solver_seconds, if(status = 'failed', printed, NULL) AS console,
    if(status = 'ok', coalesce(good, 0), 0) AS result_rows, if(status = 'ok', coalesce(bad, 0), 0) AS invalid_lines
FROM ({JOBS})
LEFT JOIN ({_LAST_RUNS}) USING (obs_path, config)
LEFT JOIN (SELECT run_id, run_seconds, console AS printed FROM solver_runs) USING (run_id)
LEFT JOIN (
    SELECT run_id, count(reason) AS bad, count(*) - bad AS good FROM ({_DATA_LINES}) GROUP BY run_id
) USING (run_id)
"""

SOLVER_FAILURES = r"""
SELECT run_id, obs_path, config, host, exit_code,
    CASE WHEN exit_code IS NULL THEN 'lost' WHEN exit_code < 0 THEN 'killed' ELSE 'failed' END AS status,
    [
        line FOR line IN [trim(raw, E' \t\r\f' || chr(11)) FOR raw IN string_split(console, chr(10))]
        IF line ILIKE 'error:%'
    ][-1] AS message,
    EXISTS (
        FROM solver_runs later
        WHERE later.obs_path = run.obs_path AND later.config = run.config
            AND later.exit_code = 0 AND later.started_at > run.started_at
    ) AS recovered
FROM solver_runs run
WHERE exit_code IS DISTINCT FROM 0
"""

RUN_METRICS = f"""
SELECT batch_id, count(*) AS attempts, count(*) FILTER (exit_code = 0) AS successes,
    coalesce(sum(solutions), 0)::BIGINT AS result_rows,
    coalesce(sum(run_seconds) FILTER (exit_code = 0), 0) AS solver_seconds,
    max(delay / 1e6 + coalesce(run_seconds, 0)) AS wall_seconds,
    if(wall_seconds > 0, solver_seconds / wall_seconds, NULL) AS speedup
FROM (
    SELECT *, epoch_us(started_at) - min(epoch_us(started_at)) OVER (PARTITION BY batch_id) AS delay
    FROM solver_runs
)
LEFT JOIN (SELECT run_id, count(*) AS solutions FROM ({PARSE_POSITIONS}) GROUP BY ALL) USING (run_id)
GROUP BY batch_id
"""

SOLVER_STRAGGLERS = """
SELECT *, run_seconds / median_seconds AS slowdown
FROM (
    SELECT run_id, batch_id, config, host, run_seconds,
        median(run_seconds) OVER (PARTITION BY batch_id, config) AS median_seconds
    FROM solver_runs
    WHERE exit_code = 0 AND run_seconds IS NOT NULL
)
WHERE median_seconds > 0 AND run_seconds > 3 * median_seconds
"""

WASTED_SOLVER_TIME = """
SELECT batch_id, config, count(*) AS attempts,
    coalesce(sum(run_seconds) FILTER (exit_code = 0 AND turn = 1), 0) AS useful_seconds,
    coalesce(sum(run_seconds) FILTER (exit_code = 0 AND turn > 1), 0) AS repeated_seconds,
    coalesce(sum(run_seconds) FILTER (exit_code IS DISTINCT FROM 0), 0) AS failed_seconds,
    (repeated_seconds + failed_seconds) / nullif(sum(run_seconds), 0) AS wasted_share
FROM (
    SELECT *, row_number() OVER (PARTITION BY obs_path, config, exit_code ORDER BY started_at, run_id) AS turn
    FROM solver_runs
)
GROUP BY batch_id, config
"""
