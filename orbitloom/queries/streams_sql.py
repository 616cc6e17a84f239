"""DuckDB SQL batch queries that compute the final tables of the monitoring streams."""

from orbitloom.queries.positions_sql import FIXES, LABELLED, OFFSETS

HOURLY_QUALITY = f"""
SELECT coalesce(network, 'unknown') AS network, profile, floor(timestamp / 3600)::BIGINT * 3600 AS hour_start,
    count(*) FILTER (is_fix) AS fixes, count(*) FILTER (NOT is_fix) AS invalid_rows,
    count(*) FILTER (is_fix AND q IN (1, 6)) AS precise_fixes,
    avg(ns) FILTER (is_fix) AS mean_satellites, max(sdu_m) FILTER (is_fix) AS max_sdu_m
FROM ({LABELLED}) LEFT JOIN stations USING (station)
GROUP BY ALL
"""

LATEST_POSITIONS = f"""
SELECT station, profile, name, timestamp, latitude, longitude, height, sdu_m,
    count(*) OVER (PARTITION BY station, profile) AS fixes
FROM ({FIXES})
QUALIFY 1 = row_number() OVER (
    PARTITION BY station, profile ORDER BY timestamp DESC, sdu_m, name, latitude, longitude, height
)
"""

TRACKING_SESSIONS = f"""
SELECT station, profile, min(timestamp) AS session_start, max(timestamp) AS session_end,
    count(*) AS fixes, min(ns) AS min_satellites
FROM (
    SELECT *, count(*) FILTER (pause > 10800) OVER (PARTITION BY station, profile ORDER BY timestamp) AS session
    FROM (
        SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY station, profile ORDER BY timestamp) AS pause
        FROM ({FIXES})
    )
)
GROUP BY station, profile, session
"""

DISPLACEMENT_ALERTS = f"""
SELECT station, min(timestamp) AS started_at, list(timestamp ORDER BY timestamp)[3] AS raised_at,
    max(timestamp) AS ended_at, count(*) AS readings, max(reading) AS peak_m
FROM (
    SELECT *, count(*) FILTER (reading <= 0.15) OVER (PARTITION BY station ORDER BY timestamp) AS calm_before
    FROM (SELECT station, timestamp, min(horizontal) AS reading FROM ({OFFSETS}) WHERE q IN (1, 6) GROUP BY ALL)
)
WHERE reading > 0.15
GROUP BY station, calm_before
HAVING count(*) >= 3
"""

SOLVER_HEALTH = """
SELECT host, window_start, count(*) AS attempts, count(*) FILTER (exit_code IS DISTINCT FROM 0) AS failures,
    coalesce(sum(run_seconds) FILTER (exit_code = 0), 0) AS solver_seconds,
    attempts >= 10 AND 5 * failures >= attempts AS unhealthy
FROM (
    SELECT *, 900 * (floor(epoch_us(started_at) / 900000000)::BIGINT - unnest(range(4))) AS window_start
    FROM solver_runs
)
GROUP BY host, window_start
"""
