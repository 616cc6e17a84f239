"""DuckDB SQL reference implementations of the catalog queries."""

from orbitloom.queries.ingest_sql import CATALOG_PATH

OBSERVATION_FILES = """
SELECT DISTINCT name, path, time_start, time_end, lower(left(name, 4)) AS station
FROM gnss_files
WHERE type = 'obs' AND time_start <= time_end
"""

CATALOG_LISTING = """
SELECT name, type, path,
    strftime(make_timestamp(time_start * 1000000::BIGINT), '%Y-%m-%d %H:%M:%S') AS time_start,
    strftime(make_timestamp(time_end * 1000000::BIGINT), '%Y-%m-%d %H:%M:%S') AS time_end
FROM gnss_files
"""

CATALOG_TEXT_ROUNDTRIP = r"""
SELECT * FROM gnss_files
WHERE NOT regexp_matches(name || type || path, '[,\r\n]') AND '\N' NOT IN (name, type, path)
"""

CATALOG_COMPACT = """
SELECT name, type, min(path) AS path, time_start, time_end, count(*) AS copies FROM gnss_files GROUP BY ALL
"""

CATALOG_AUDIT = f"""
SELECT * FROM (
    SELECT * EXCLUDE (copies), unnest([
        if(type NOT IN ('obs', 'rinex', 'sp3', 'clk', 'ionex'), 'unknown_type', NULL),
        if(time_start IS NULL OR time_end IS NULL, 'missing_time', NULL),
        if(time_end < time_start, 'inverted_span', NULL),
        if(NOT contains(name, '.'), 'no_extension', NULL),
        if(contains(name, '.') AND path != {CATALOG_PATH}, 'wrong_path', NULL),
        if(copies > 1, 'repeated', NULL)
    ]) AS problem, copies
    FROM (SELECT *, count(*) AS copies FROM gnss_files GROUP BY ALL)
)
WHERE problem IS NOT NULL
"""

PRODUCT_CALENDAR = """
WITH files AS (
    SELECT DISTINCT *, make_timestamp(time_start * 1000000::BIGINT)::DATE AS day
    FROM gnss_files
    WHERE type IN ('obs', 'rinex', 'sp3', 'clk', 'ionex') AND time_start IS NOT NULL
), sets AS (
    SELECT a.day, count(*) AS n
    FROM files a JOIN files b USING (time_start) JOIN files c USING (time_start)
    WHERE a.type = 'sp3' AND b.type = 'clk' AND c.type = 'ionex'
    GROUP BY ALL
)
SELECT day, count(*) FILTER (type = 'obs') AS obs_files, count(*) FILTER (type = 'rinex') AS nav_files,
    count(*) FILTER (type = 'sp3') AS sp3_files, count(*) FILTER (type = 'clk') AS clk_files,
    count(*) FILTER (type = 'ionex') AS ionex_files, coalesce(max(n), 0) AS product_sets,
    nav_files > 0 AND product_sets > 0 AS ready
FROM files LEFT JOIN sets USING (day)
GROUP BY day
"""


def _coverage_periods_sql(max_gap: int) -> str:
    """Build a gaps-and-islands query that merges files at most `max_gap` seconds apart into coverage periods."""
    return f"""
    WITH files AS ({OBSERVATION_FILES}), starts AS (
        SELECT DISTINCT station, time_start AS period_start
        FROM files f ANTI JOIN files e
        ON e.station = f.station AND e.time_start < f.time_start AND f.time_start::BIGINT - e.time_end <= {max_gap}
    )
    SELECT f.station, period_start, max(time_end) AS period_end, count(*) AS files
    FROM files f ASOF JOIN starts s ON f.station = s.station AND f.time_start >= s.period_start
    GROUP BY ALL
    """


STATION_COVERAGE_PERIODS = f"""
SELECT *, period_start::BIGINT - lag(period_end) OVER (PARTITION BY station ORDER BY period_start) AS outage_before_s
FROM ({_coverage_periods_sql(30)})
"""

STATION_DAILY_COMPLETENESS = f"""
WITH days AS (
    SELECT station, 86400 * day AS midnight, count(*) AS files
    FROM (
        SELECT station,
            unnest(generate_series(floor(time_start / 86400)::BIGINT, floor(time_end / 86400)::BIGINT)) AS day
        FROM ({OBSERVATION_FILES})
    )
    GROUP BY ALL
)
SELECT station, make_timestamp(midnight * 1000000)::DATE AS day, days.files,
    sum(greatest(0, least(period_end, midnight + 86399) - greatest(period_start, midnight) + 1))::BIGINT AS covered_s,
    covered_s / 86400 AS completeness
FROM days JOIN ({_coverage_periods_sql(0)}) USING (station)
GROUP BY station, midnight, days.files
"""

SUPERSEDED_OBSERVATIONS = f"""
WITH files AS ({OBSERVATION_FILES})
SELECT f.*, first(c.path ORDER BY c.time_end DESC, c.time_start, c.path) AS covered_by
FROM files f JOIN files c
ON c.station = f.station AND c.time_start <= f.time_start AND c.time_end >= f.time_end
    AND (c.time_start != f.time_start OR c.time_end != f.time_end)
GROUP BY ALL
"""

# The exact counts that `approx_active_stations` estimates.
EXACT_ACTIVE_STATIONS = """
WITH files AS (
    SELECT lower(left(name, 4)) AS station, make_timestamp(time_start * 1000000::BIGINT)::DATE AS day
    FROM gnss_files
    WHERE type = 'obs' AND time_start IS NOT NULL
)
SELECT d.day, count(*) FILTER (f.day = d.day) AS files,
    count(DISTINCT station) FILTER (f.day = d.day) AS stations_day,
    count(DISTINCT station) FILTER (f.day > d.day - 7) AS stations_week,
    count(DISTINCT station) AS stations_to_date
FROM (SELECT DISTINCT day FROM files) d JOIN files f ON f.day <= d.day
GROUP BY ALL
"""
