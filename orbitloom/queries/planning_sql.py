"""DuckDB SQL equivalents of the planning queries, with time predicates evaluated directly on all pairs."""

from orbitloom.queries.ingest_sql import NEW_CATALOG_ROWS

CONFIGS = "SELECT DISTINCT config FROM profiles WHERE ends_with(config, '.conf')"
RESULT_NAME = "left(name, -4) || '_' || config"

PRODUCT_SETS = """
SELECT c.path AS clk_path, o.path AS sp3_path, i.path AS ionex_path,
    i.time_start AS sat_time_start, i.time_end AS sat_time_end
FROM (FROM gnss_files WHERE type = 'ionex') i
JOIN (FROM gnss_files WHERE type = 'clk') c USING (time_start)
JOIN (FROM gnss_files WHERE type = 'sp3') o USING (time_start)
"""

_PAIRS = """
SELECT o.name, n.path AS nav_path, o.path AS obs_path,
    greatest(o.time_start, n.time_start) AS rover_time_start, least(o.time_end, n.time_end) AS rover_time_end
FROM (FROM gnss_files WHERE type = 'obs') o JOIN (FROM gnss_files WHERE type = 'rinex') n
"""

_ENDS_TOGETHER = "n.time_start <= o.time_start AND o.time_end::BIGINT - n.time_end BETWEEN -3599 AND 3599"

ROVER_PAIRS = f"{_PAIRS} ON {_ENDS_TOGETHER}"

ROVER_PAIRS_BY_STEM = f"""{_PAIRS}
ON left(o.name, -4) = left(n.name, -4) AND n.time_start >= o.time_start AND n.time_end >= o.time_end
"""

JOB_INPUTS = f"""
SELECT name, nav_path, obs_path, clk_path, sp3_path, ionex_path, rover_time_start, rover_time_end
FROM ({ROVER_PAIRS}) JOIN ({PRODUCT_SETS}) ON sat_time_start <= rover_time_start AND rover_time_end <= sat_time_end
"""

DISTINCT_JOB_INPUTS = f"SELECT DISTINCT * FROM ({JOB_INPUTS})"

JOBS = f"SELECT *, unnest((SELECT list(config) FROM ({CONFIGS}))) AS config FROM ({JOB_INPUTS})"

ARGV = """[
    '-k', 'xx/' || config,
    '-ts', strftime(make_timestamp(rover_time_start * 1000000::BIGINT), '%Y/%m/%d %H:%M:%S'),
    '-te', strftime(make_timestamp(rover_time_end * 1000000::BIGINT), '%Y/%m/%d %H:%M:%S'),
    '-o', 'xx/' || left(name, -4) || '_' || left(config, -5) || '.pos'
] || ['xx/' || split_part(path, '/', -1) FOR path IN [obs_path, nav_path, clk_path, sp3_path, ionex_path]]"""

JOB_COMMANDS = f"SELECT name, obs_path, config, {RESULT_NAME} AS result_name, {ARGV} AS argv FROM ({JOBS})"


def _set_option_sql(key: str, value_expr: str) -> str:
    return rf"regexp_replace(content, '{key}[^\n]*', '{key}=' || replace({value_expr}, '\', '\\'), 'g')"


def _localise_profiles_sql(profiles: str, key: str) -> str:
    return rf"""
    SELECT config,
        if(path IS NULL, content, {_set_option_sql(key, "split_part(path, '/', -1)")}) AS content,
        list_sort(list_distinct(list_append(shipped, path))) AS shipped
    FROM ({profiles}) LEFT JOIN (SELECT path FROM side_files)
    ON path = trim(regexp_extract_all(content, '{key} *=([^\n]*)', 1)[1], E' \t\r\f' || chr(11))
    """


_USABLE_PROFILES = "SELECT DISTINCT *, []::VARCHAR[] AS shipped FROM profiles WHERE ends_with(config, '.conf')"

LOCALISED_PROFILES = _localise_profiles_sql(
    _localise_profiles_sql(
        _localise_profiles_sql(_USABLE_PROFILES, "file-satantfile"), "file-rcvantfile"
    ),
    "file-dcbfile",
)

JOB_PROFILE_TEXTS = f"""
SELECT obs_path, ionex_path, config,
    {_set_option_sql("file-ionofile", "'xx/' || split_part(ionex_path, '/', -1)")} AS content
FROM (SELECT DISTINCT obs_path, ionex_path, config FROM ({JOBS})) JOIN ({LOCALISED_PROFILES}) USING (config)
"""

JOB_INPUT_STAGING = f"""
SELECT path, role, 'xx/' || split_part(path, '/', -1) AS local_name, count(*) AS jobs,
    count(DISTINCT obs_path) AS observations, count(DISTINCT path) OVER (PARTITION BY local_name) > 1 AS name_clash
FROM (
    SELECT obs_path, unnest([nav_path, obs_path, clk_path, sp3_path, ionex_path]) AS path,
        unnest(['nav', 'obs', 'clk', 'sp3', 'ionex']) AS role
    FROM ({JOBS})
)
GROUP BY path, role
"""

PLAN_COUNTS = f"""
SELECT *, job_inputs * profiles AS jobs, if(jobs = 0, 16, least(16, jobs // 20 + 1)) AS work_units
FROM (
    SELECT
        (SELECT count(*) FROM ({PRODUCT_SETS})) AS product_sets,
        (SELECT count(*) FROM ({ROVER_PAIRS})) AS rover_pairs,
        (SELECT count(*) FROM ({ROVER_PAIRS}) WHERE rover_time_start > rover_time_end) AS inverted_pairs,
        (SELECT count(*) FROM ({JOB_INPUTS})) AS job_inputs,
        (SELECT count(*) FROM ({JOB_INPUTS}) WHERE rover_time_start > rover_time_end) AS inverted_inputs,
        (SELECT count(*) FROM ({CONFIGS})) AS profiles
)
"""

PENDING_JOBS = f"""
SELECT obs_path, config, count(run_id) AS attempts,
    last(run_id ORDER BY started_at, run_id) AS last_run_id,
    last(exit_code ORDER BY started_at, run_id) AS last_exit_code
FROM (SELECT DISTINCT obs_path, config FROM ({JOBS})) LEFT JOIN solver_runs USING (obs_path, config)
GROUP BY ALL
HAVING count(*) FILTER (exit_code = 0) = 0
"""

BEST_JOB_INPUTS = f"""
SELECT *, count(*) OVER (PARTITION BY obs_path) AS candidates
FROM ({DISTINCT_JOB_INPUTS})
WHERE rover_time_start <= rover_time_end
QUALIFY 1 = row_number() OVER (
    PARTITION BY obs_path
    ORDER BY rover_time_end::BIGINT - rover_time_start DESC,
        nav_path, clk_path, sp3_path, ionex_path, name, rover_time_start
)
"""

UNPLANNED_OBSERVATIONS = f"""
SELECT o.name, o.path, o.time_start, o.time_end, CASE
    WHEN o.time_start IS NULL OR o.time_end IS NULL THEN 'no_time'
    WHEN count(n.path) = 0 THEN 'no_navigation'
    ELSE 'no_products' END AS reason
FROM (FROM gnss_files WHERE type = 'obs') o
LEFT JOIN (FROM gnss_files WHERE type = 'rinex') n ON {_ENDS_TOGETHER}
LEFT JOIN ({PRODUCT_SETS})
    ON n.path IS NOT NULL AND sat_time_start <= o.time_start AND least(o.time_end, n.time_end) <= sat_time_end
GROUP BY o.name, o.path, o.time_start, o.time_end
HAVING count(ionex_path) = 0
"""

JOBS_UNLOCKED_BY_DELIVERIES = f"""
WITH enlarged AS MATERIALIZED (FROM gnss_files UNION ALL {NEW_CATALOG_ROWS})
SELECT *,
    if(obs_path IN (SELECT path FROM gnss_files WHERE type = 'obs'), 'late_product', 'new_observation') AS cause
FROM ({JOB_INPUTS.replace("gnss_files", "enlarged")} EXCEPT {JOB_INPUTS})
"""

RESULT_NAME_COLLISIONS = f"""
SELECT {RESULT_NAME} AS result_name, count(*) AS jobs, count(DISTINCT job) AS distinct_jobs,
    count(DISTINCT obs_path) AS observation_files,
    min(rover_time_start) AS first_start, max(rover_time_end) AS last_end
FROM ({JOBS}) job
GROUP BY ALL
HAVING count(*) > 1
"""
