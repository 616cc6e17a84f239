"""DuckDB SQL equivalents of the position queries, using exact medians, window functions and all-pairs joins."""

from orbitloom.queries.catalog_sql import OBSERVATION_FILES
from orbitloom.schemas import SOLUTION_COLUMNS

LABELLED = f"""
SELECT *, lower(left(name, 4)) AS station, split_part(name, '_', -1) AS profile,
    regexp_extract_all(name, '(?s)^(.*)_', 1)[1] AS stem, make_timestamp(timestamp * 1000000)::DATE AS day,
    {" AND ".join(f"isfinite({name})" for name in SOLUTION_COLUMNS)} AS is_fix
FROM stored_positions
"""

FIXES = f"SELECT * FROM ({LABELLED}) WHERE is_fix"

SURVEYED = "SELECT * FROM stations WHERE isfinite(latitude) AND isfinite(longitude) AND isfinite(height)"

OFFSETS = f"""
SELECT f.*, s.network, f.longitude - s.longitude AS turn,
    (f.latitude - s.latitude) * 111320 AS north,
    (turn - 360 * sign(turn) * (abs(turn) > 180)::INT) * 111320 * cos(radians(s.latitude)) AS east,
    f.height - s.height AS up,
    sqrt(north * north + east * east) AS horizontal
FROM ({FIXES}) f JOIN ({SURVEYED}) s USING (station)
"""

DAILY_OFFSETS = f"""
SELECT network, station, day, median(north) AS north, median(east) AS east, median(up) AS up
FROM ({OFFSETS})
WHERE q IN (1, 6)
GROUP BY ALL
"""

_ONE_PER_SECOND = f"""
{FIXES} QUALIFY row_number() OVER (PARTITION BY name, timestamp ORDER BY sdu_m, latitude, longitude, height) = 1
"""

# Haversine distance in metres between the rows aliased `a` and `b`.
_DISTANCE = """(2 * 6371000 * asin(sqrt(least(1,
    sin(radians(a.latitude - b.latitude) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2
))))"""

DAILY_STATION_POSITIONS = f"""
SELECT station, profile, day, count(*) AS fixes,
    weighted_avg(north, 1 / sdn_m ** 2) AS north_m,
    weighted_avg(east, 1 / sde_m ** 2) AS east_m,
    weighted_avg(up, 1 / sdu_m ** 2) AS up_m,
    1 / sqrt(sum(1 / sdn_m ** 2)) AS sigma_north_m,
    1 / sqrt(sum(1 / sde_m ** 2)) AS sigma_east_m,
    1 / sqrt(sum(1 / sdu_m ** 2)) AS sigma_up_m
FROM ({OFFSETS})
WHERE least(sdn_m, sde_m, sdu_m) > 0
GROUP BY station, profile, day
"""

POSITION_ACCURACY = f"""
SELECT station, profile, count(*) AS fixes,
    avg(north) AS bias_north_m, avg(east) AS bias_east_m, avg(up) AS bias_up_m,
    sqrt(avg(horizontal ** 2)) AS rms_horizontal_m, sqrt(avg(up ** 2)) AS rms_up_m,
    min(horizontal) FILTER (100 * not_above >= 95 * n) AS p95_horizontal_m
FROM (
    SELECT *, count(*) OVER (PARTITION BY station, profile ORDER BY horizontal) AS not_above,
        count(*) OVER (PARTITION BY station, profile) AS n
    FROM ({OFFSETS})
)
GROUP BY ALL
"""

PROFILE_COMPARISON = f"""
WITH kept AS ({_ONE_PER_SECOND})
SELECT a.station, a.profile, count(*) AS matches,
    avg({_DISTANCE}) AS mean_distance_m, max({_DISTANCE}) AS max_distance_m,
    avg(a.height - b.height) AS mean_height_diff_m, sqrt(avg((a.height - b.height) ** 2)) AS rms_height_diff_m
FROM kept a JOIN kept b USING (stem, timestamp)
WHERE a.profile != 'PPP.conf' AND b.profile = 'PPP.conf'
GROUP BY ALL
"""

SOLUTION_QUALITY_ROLLUP = f"""
SELECT
    CASE grouping(profile, day, q) WHEN 0 THEN 'kind' WHEN 1 THEN 'day' WHEN 3 THEN 'profile' ELSE 'all' END AS level,
    profile, day, q, count(*) AS fixes, count(DISTINCT station) AS stations,
    avg(ns) AS mean_satellites, avg(sdu_m) AS mean_sdu_m, avg((q IN (1, 6))::INT) AS precise_share
FROM ({FIXES})
GROUP BY ROLLUP (profile, day, q)
HAVING count(*) > 0
"""

ACCURACY_MAP = f"""
SELECT profile, (5 * floor(s.latitude / 5))::INT AS cell_lat, (5 * floor(s.longitude / 5))::INT AS cell_lon,
    hour(make_timestamp(timestamp * 1000000))::INT AS utc_hour,
    count(*) AS fixes, count(DISTINCT station) AS stations,
    avg(up) AS mean_up_m, sqrt(avg(horizontal ** 2)) AS rms_horizontal_m
FROM ({OFFSETS}) JOIN stations s USING (station)
GROUP BY ALL
"""

# Exact errors underlying the estimates from `approx_error_percentiles`.
SORTED_DAILY_ERRORS = f"""
SELECT profile, day, list(horizontal ORDER BY horizontal) AS errors FROM ({OFFSETS}) GROUP BY ALL
"""

PRECISION_CALIBRATION = f"""
SELECT profile, q, count(*) AS fixes, count(*) FILTER (NOT usable) AS unusable,
    avg(((n * n - 2 * rho * n * e + e * e) / (1 - rho * rho) <= 5.991)::INT) FILTER (usable) AS horizontal_share,
    avg((up * up <= 3.841 * sdu_m * sdu_m)::INT) FILTER (usable) AS vertical_share
FROM (
    SELECT *, north / sdn_m AS n, east / sde_m AS e, sign(sdne_m) * sdne_m ** 2 / (sdn_m * sde_m) AS rho,
        least(sdn_m, sde_m, sdu_m) > 0 AND abs(rho) < 1 AS usable
    FROM ({OFFSETS})
)
GROUP BY ALL
"""

CONVERGENCE_TIMES = f"""
SELECT name, day, count(*) AS fixes, min(timestamp) AS first_timestamp,
    min(timestamp) FILTER (stays_settled) AS converged_at, converged_at - first_timestamp AS convergence_s
FROM (
    SELECT *,
        bool_and(sdn_m < 0.1 AND sde_m < 0.1) OVER (PARTITION BY name, day ORDER BY timestamp DESC) AS stays_settled
    FROM ({FIXES})
)
GROUP BY name, day
"""

POSITION_OUTLIERS = f"""
SELECT name, timestamp, height, median_height, (height - median_height) / (1.4826 * mad) AS score
FROM (
    SELECT *, median(abs(height - median_height)) OVER (PARTITION BY name, day) AS mad,
        count(*) OVER (PARTITION BY name, day) AS n
    FROM (SELECT *, median(height) OVER (PARTITION BY name, day) AS median_height FROM ({FIXES}))
)
WHERE n >= 8 AND mad > 0 AND abs(score) > 5
"""

BEST_EPOCH_SOLUTIONS = f"""
SELECT station, timestamp, name, latitude, longitude, height, q, sdu_m,
    count(*) OVER (PARTITION BY station, timestamp) AS candidates
FROM ({FIXES})
QUALIFY 1 = row_number() OVER (
    PARTITION BY station, timestamp
    ORDER BY list_position([1, 6, 2, 4, 3, 5]::DOUBLE[], q) NULLS LAST, sdu_m, name, latitude, longitude, height, q
)
"""

SOLUTION_AVAILABILITY = f"""
SELECT name, path, time_start, time_end, profiles, solved_seconds,
    list_max([marks[i + 1] - marks[i] FOR i IN range(1, len(marks))]) AS longest_gap_s
FROM (
    SELECT o.name, path, time_start, time_end, count(DISTINCT profile) AS profiles,
        count(DISTINCT timestamp) AS solved_seconds,
        list_sort(list(coalesce(timestamp, time_start)) || [time_start::BIGINT, time_end]) AS marks
    FROM ({OBSERVATION_FILES}) o
    LEFT JOIN ({FIXES}) f ON stem = left(o.name, -4) AND timestamp BETWEEN time_start AND time_end
    GROUP BY o.name, path, time_start, time_end
)
"""

TRACK_SUMMARIES = f"""
WITH points AS (FROM ({_ONE_PER_SECOND}) ANTI JOIN ({SURVEYED}) USING (station))
SELECT name, day, count(*) AS points, max(timestamp) - min(timestamp) AS duration_s,
    coalesce(sum(leg), 0) AS length_m, max(leg / seconds) AS max_speed_mps
FROM (
    SELECT a.*, a.timestamp - b.timestamp AS seconds, if(seconds > 0, {_DISTANCE}, NULL) AS leg
    FROM points a ASOF LEFT JOIN points b ON a.name = b.name AND a.day = b.day AND a.timestamp > b.timestamp
)
GROUP BY ALL
"""

SMOOTHED_OFFSETS = f"""
SELECT station, profile, timestamp, count(*) OVER recent AS fixes,
    avg(north) OVER recent AS north_m, avg(east) OVER recent AS east_m, avg(up) OVER recent AS up_m
FROM ({OFFSETS})
WINDOW recent AS (PARTITION BY station, profile ORDER BY timestamp RANGE 21599 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY station, profile, timestamp) = 1
"""

STATION_VELOCITIES = f"""
SELECT station, count(*) AS days, min(day) AS first_day, max(day) AS last_day,
    1000 * regr_slope(north, day - DATE '2024-01-01') AS north_mm_per_day,
    1000 * regr_slope(east, day - DATE '2024-01-01') AS east_mm_per_day,
    1000 * regr_slope(up, day - DATE '2024-01-01') AS up_mm_per_day
FROM ({DAILY_OFFSETS})
GROUP BY station
HAVING count(*) >= 5
"""

DISPLACEMENT_STEPS = f"""
WITH daily AS ({DAILY_OFFSETS})
SELECT station, day,
    median(north) FILTER (later) - median(north) FILTER (NOT later) AS step_north_m,
    median(east) FILTER (later) - median(east) FILTER (NOT later) AS step_east_m,
    median(up) FILTER (later) - median(up) FILTER (NOT later) AS step_up_m,
    sqrt(step_north_m ** 2 + step_east_m ** 2) AS step_horizontal_m
FROM (
    SELECT station, d.day, o.north, o.east, o.up, o.day >= d.day AS later
    FROM daily d JOIN daily o USING (station)
    WHERE o.day - d.day BETWEEN -3 AND 2
)
GROUP BY station, day
HAVING count(*) FILTER (later) >= 2 AND count(*) FILTER (NOT later) >= 2 AND step_horizontal_m > 0.1
"""

CLIPPED_STATION_OFFSETS = f"""
WITH RECURSIVE kept AS (
    SELECT station, profile, north, east, up, 0 AS pass FROM ({OFFSETS})
    UNION ALL
    SELECT station, profile, north, east, up, pass + 1
    FROM (
        SELECT *,
            abs(north - avg(north) OVER series) > 3 * stddev_pop(north) OVER series + 1e-6
            OR abs(east - avg(east) OVER series) > 3 * stddev_pop(east) OVER series + 1e-6
            OR abs(up - avg(up) OVER series) > 3 * stddev_pop(up) OVER series + 1e-6 AS dropped
        FROM kept
        WINDOW series AS (PARTITION BY station, profile)
    )
    QUALIFY bool_or(dropped) OVER (PARTITION BY station, profile) AND NOT dropped
)
SELECT station, profile, max(count(*)) OVER (PARTITION BY station, profile) AS fixes, count(*) AS kept,
    pass AS rounds, avg(north) AS north_m, avg(east) AS east_m, avg(up) AS up_m,
    stddev_pop(north) AS sd_north_m, stddev_pop(east) AS sd_east_m, stddev_pop(up) AS sd_up_m
FROM kept
GROUP BY station, profile, pass
QUALIFY pass = max(pass) OVER (PARTITION BY station, profile)
"""

NEAREST_REFERENCE_STATION = f"""
WITH places AS (
    {FIXES}
    QUALIFY row_number() OVER (PARTITION BY name, day ORDER BY timestamp, sdu_m, latitude, longitude, height) = 1
)
SELECT name, day, count(b.station) AS candidates,
    first(b.station ORDER BY {_DISTANCE}, b.station) AS reference_station,
    min({_DISTANCE}) FILTER (b.station IS NOT NULL) AS distance_m
FROM places a LEFT JOIN ({SURVEYED}) b ON a.station != b.station AND {_DISTANCE} <= 20000
GROUP BY name, day
"""

STATION_SUBNETWORKS = f"""
WITH RECURSIVE links AS (
    SELECT a.station, b.station AS other FROM ({SURVEYED}) a JOIN ({SURVEYED}) b ON {_DISTANCE} <= 20000
), reach AS (
    FROM links
    UNION
    SELECT reach.station, links.other FROM reach JOIN links ON reach.other = links.station
)
SELECT station, min(other) AS subnetwork, count(*) AS members,
    (SELECT count(*) - 1 FROM links WHERE links.station = reach.station) AS neighbours
FROM reach
GROUP BY station
"""
