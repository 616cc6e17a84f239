"""DuckDB SQL for the rows the models score and the constant baselines they should outperform."""

from orbitloom.queries.positions_sql import OFFSETS

_HELD_OUT_RUN_FILTER = "started_at >= TIMESTAMPTZ '2024-03-12 00:00:00+00'"
_HELD_OUT_FIX_FILTER = "day >= DATE '2024-03-05'"

HELD_OUT_RUNTIMES = f"""
SELECT run_id, run_seconds, median(run_seconds) FILTER (NOT {_HELD_OUT_RUN_FILTER}) OVER () AS training_median
FROM solver_runs
WHERE exit_code = 0 AND run_seconds > 0
QUALIFY {_HELD_OUT_RUN_FILTER}
"""

HELD_OUT_FAILURES = f"""
SELECT run_id, exit_code != 0 AS failed FROM solver_runs WHERE exit_code IS NOT NULL AND {_HELD_OUT_RUN_FILTER}
"""

HELD_OUT_POSITION_ERRORS = f"""
SELECT name, timestamp, horizontal, median(horizontal) FILTER (NOT {_HELD_OUT_FIX_FILTER}) OVER () AS training_median
FROM ({OFFSETS})
QUALIFY {_HELD_OUT_FIX_FILTER}
"""

STATION_NOISE = f"""
SELECT station, median(horizontal) AS horizontal_m, median(abs(up)) AS vertical_m
FROM ({OFFSETS})
WHERE q IN (1, 6)
GROUP BY station
HAVING count(*) >= 20
"""
