"""DuckDB SQL reference implementations of the ingest queries. They parse line by line and are not meant to scale."""

_STAMP_TAIL = r"( +\d{1,2}){5}"

# One row per line of each delivery, with its line number.
LINES = r"""
SELECT delivery_id, line_no, regexp_replace(line, '\r$', '') AS line
FROM (
    SELECT delivery_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT delivery_id, string_split(content, chr(10)) AS lines FROM incoming_files)
)
"""

# One row per timestamped record, with its kind and time.
RECORDS = rf"""
WITH lines AS (
    SELECT *, lead(line, 3) OVER in_file AS third, lead(line, 5) OVER in_file AS fifth
    FROM ({LINES})
    WINDOW in_file AS (PARTITION BY delivery_id ORDER BY line_no)
), layouts(kind, shift, pattern) AS (VALUES
    ('observation', 0, '^> (\d{{4}}{_STAMP_TAIL})(\D|$)'),
    ('observation', 1, '^ (\d\d{_STAMP_TAIL})\.\d{{7}}(\D|$)'),
    ('glonass', 0, '^R\d\d (\d{{4}}{_STAMP_TAIL})(\D|$)'),
    ('sbas', 0, '^S\d\d (\d{{4}}{_STAMP_TAIL})(\D|$)'),
    ('broadcast', 0, '^[GE]\d\d (\d{{4}}{_STAMP_TAIL})(\D|$)'),
    ('broadcast', 1, '^[ \d]\d (\d\d{_STAMP_TAIL})\.\d(\D|$)'),
    ('map', 0, '^ *(\d{{4}}{_STAMP_TAIL})(\.\d*)? +EPOCH OF CURRENT MAP'),
    ('clock', 0, '^AS +... +(\d{{4}}{_STAMP_TAIL})(\D|$)'),
    ('orbit', 0, '^\* +(\d{{4}}{_STAMP_TAIL})(\D|$)')
), matched AS (
    SELECT *,
        regexp_extract_all(regexp_extract(line, pattern, 1), '\d+')::BIGINT[] AS t,
        try_cast(replace(substr(third, 5 - shift, 19), 'D', 'E') AS DOUBLE) AS toe,
        try_cast(replace(substr(fifth, 43 - shift, 19), 'D', 'E') AS DOUBLE) AS week
    FROM lines JOIN layouts ON regexp_matches(line, pattern)
    WHERE regexp_matches(line, '\d\d{_STAMP_TAIL}')
), dated AS (
    SELECT *, try(make_timestamp(t[1] + shift * if(t[1] < 80, 2000, 1900), t[2], t[3], t[4], t[5], t[6])) AS printed
    FROM matched
    WHERE (shift = 1 OR t[1] > 0) AND t[4] < 24 AND t[6] < 60
)
SELECT delivery_id, line_no, line, kind, shift,
    floor(if(kind = 'broadcast', 315964800 + 604800 * week + toe, epoch(printed)))::BIGINT AS time
FROM dated
WHERE printed IS NOT NULL AND (kind != 'broadcast' OR toe BETWEEN 0 AND 999999 AND week BETWEEN 0 AND 999999)
"""

DETECT_COVERAGE = rf"""
WITH spans AS (
    SELECT delivery_id, arg_min(time, line_no) AS time_start, arg_max(time, line_no) AS time_end,
        list_position(['glonass', 'sbas', 'broadcast', 'observation', 'map', 'clock', 'orbit'], kind) AS place
    FROM ({RECORDS}) JOIN incoming_files USING (delivery_id)
    WHERE CASE
        WHEN contains(source_path, '.sp3') OR contains(source_path, '.SP3') THEN kind = 'orbit'
        WHEN contains(source_path, '.clk') OR contains(source_path, '.CLK') THEN kind = 'clock'
        ELSE true END
    GROUP BY delivery_id, kind
), deciding AS (
    SELECT * FROM spans QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY place) = 1
)
SELECT delivery_id, ['rinex', 'rinex', 'rinex', 'obs', 'ionex', 'clk', 'sp3'][place] AS type, time_start, time_end
FROM incoming_files LEFT JOIN deciding USING (delivery_id)
"""

CATALOG_PATH = r"""'/tmp/gnss/' || regexp_extract(name, '(?s)^(.*)\.', 1)
    || '_' || time_start || '_' || time_end || regexp_extract(name, '\.[^.]*$')"""

# One row per delivery, with its name, coverage and target catalog path.
_EXAMINED = f"""
SELECT *, {CATALOG_PATH} AS path,
    least(time_start, time_end) >= -2147483648 AND greatest(time_start, time_end) <= 2147483647 AS in_range
FROM (
    SELECT *, split_part(source_path, '/', -1) AS name
    FROM incoming_files JOIN ({DETECT_COVERAGE}) USING (delivery_id)
)
"""

_ACCEPTED = f"""
SELECT name, type, path, time_start::INT AS time_start, time_end::INT AS time_end, arrived_at
FROM ({_EXAMINED})
WHERE in_range AND contains(name, '.')
"""

INGEST_RESUME = f"""
SELECT name, type, path, time_start, time_end, min(timezone('UTC', arrived_at))::DATE AS run_day
FROM ({_ACCEPTED}) ANTI JOIN gnss_files USING (name, type, time_start, time_end)
GROUP BY ALL
"""

NEW_CATALOG_ROWS = f"SELECT * EXCLUDE (run_day) FROM ({INGEST_RESUME})"

INGEST_FORCED = f"""
SELECT *, false AS is_new FROM gnss_files
UNION ALL
SELECT * EXCLUDE (arrived_at), true FROM ({_ACCEPTED})
"""

INGEST_OUTCOMES = f"""
WITH stored AS (
    SELECT name, type, time_start, time_end, min(path) AS stored_path FROM gnss_files GROUP BY ALL
), judged AS (
    SELECT *, CASE
        WHEN type IS NULL THEN 'unrecognised'
        WHEN NOT in_range THEN 'out_of_range'
        WHEN stored_path IS NOT NULL THEN 'present'
        WHEN NOT contains(name, '.') THEN 'no_extension'
        WHEN row_number() OVER (PARTITION BY name, type, time_start, time_end ORDER BY delivery_id) > 1
            THEN 'repeat'
        ELSE 'registered' END AS outcome
    FROM ({_EXAMINED}) LEFT JOIN stored USING (name, type, time_start, time_end)
)
SELECT delivery_id, name, outcome, if(outcome IN ('repeat', 'registered'), path, stored_path) AS path
FROM judged
"""

NAVIGATION_SECTION_SPANS = f"""
SELECT delivery_id, kind AS section, count(*) AS records, count(DISTINCT left(line, 3)) AS satellites,
    arg_min(time, line_no) AS time_start, arg_max(time, line_no) AS time_end,
    row_number() OVER (PARTITION BY delivery_id ORDER BY kind != 'glonass', kind != 'sbas') = 1 AS decides
FROM ({RECORDS})
WHERE kind IN ('glonass', 'sbas', 'broadcast')
GROUP BY delivery_id, kind
"""

CONFLICTING_DELIVERIES = f"""
SELECT name, type, time_start, time_end, count(*) AS deliveries, count(DISTINCT content) AS versions,
    first(delivery_id ORDER BY arrived_at, delivery_id) AS first_delivery_id,
    last(delivery_id ORDER BY arrived_at, delivery_id) AS last_delivery_id
FROM ({_EXAMINED})
WHERE type IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
"""

OBSERVATION_FILE_QUALITY = f"""
WITH records AS (
    SELECT delivery_id, time, substr(line, 33 - 3 * shift, 3) AS stated,
        time < lag(time) OVER (PARTITION BY delivery_id ORDER BY line_no) AS early
    FROM ({RECORDS})
    WHERE kind = 'observation'
), steps AS (
    SELECT delivery_id, time - lag(time) OVER (PARTITION BY delivery_id ORDER BY time) AS step
    FROM (SELECT DISTINCT delivery_id, time FROM records)
), intervals AS (
    SELECT delivery_id, first(step ORDER BY n DESC, step) AS interval_s
    FROM (SELECT delivery_id, step, count(step) AS n FROM steps GROUP BY ALL)
    GROUP BY ALL
), spacing AS (
    SELECT delivery_id, interval_s, max(step) AS longest_step_s, count(*) FILTER (step > interval_s) AS gaps
    FROM steps JOIN intervals USING (delivery_id)
    GROUP BY ALL
)
SELECT delivery_id, count(*) AS records, count(DISTINCT time) AS epochs, count(*) FILTER (early) AS out_of_order,
    interval_s, longest_step_s, gaps, avg(try_cast(stated AS INT)) FILTER (length(stated) = 3) AS mean_satellites
FROM records JOIN spacing USING (delivery_id)
GROUP BY ALL
"""

DELIVERY_LATENCY = f"""
SELECT type, make_timestamp(arrival * 1000000)::DATE AS day, count(*) AS files,
    median((arrival - time_end)::DOUBLE) AS median_delay_s,
    list_sort(list(arrival - time_end))[ceil(count(*) * 0.95)::BIGINT]::DOUBLE AS p95_delay_s
FROM (
    SELECT name, type, time_start, time_end, floor(epoch(min(arrived_at)))::BIGINT AS arrival
    FROM ({_EXAMINED})
    WHERE type IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
"""

# One row per station, with its WGS 84 Earth-fixed (ECEF) coordinates if it has been surveyed.
EARTH_FIXED_STATIONS = """
SELECT station, receiver,
    if(isfinite(latitude + longitude + height), radians(latitude), NULL) AS phi,
    if(phi IS NULL, NULL, radians(longitude)) AS turn,
    6378137 / sqrt(1 - 0.0066943799901413165 * sin(phi) ** 2) AS normal,
    (normal + height) * cos(phi) * cos(turn) AS x,
    (normal + height) * cos(phi) * sin(turn) AS y,
    (normal * (1 - 0.0066943799901413165) + height) * sin(phi) AS z
FROM stations
"""

OBSERVATION_HEADER_AUDIT = rf"""
WITH fields AS (
    SELECT delivery_id,
        arg_min(line[:60], line_no) FILTER (starts_with(line[61:], 'MARKER NAME')) AS marker_field,
        arg_min(line[21:40], line_no) FILTER (starts_with(line[61:], 'REC # / TYPE')) AS receiver_field,
        arg_min(line, line_no) FILTER (starts_with(line[61:], 'APPROX POSITION XYZ')) AS place,
        arg_min(try_strptime(regexp_extract(line, '^ *(\d{{4}}{_STAMP_TAIL})', 1), '%Y %m %d %H %M %S'), line_no)
            FILTER (starts_with(line[61:], 'TIME OF FIRST OBS')) AS first_time
    FROM ({LINES})
    GROUP BY ALL
), compared AS (
    SELECT *, lower(left(name, 4)) AS claimed,
        nullif(trim(marker_field, ' '), '') AS marker, nullif(trim(receiver_field, ' '), '') AS stated_receiver,
        sqrt(
            (try_cast(place[1:14] AS DOUBLE) - x) ** 2 + (try_cast(place[15:28] AS DOUBLE) - y) ** 2
            + (try_cast(place[29:42] AS DOUBLE) - z) ** 2
        ) AS place_error_m,
        epoch(first_time)::BIGINT - time_start AS start_error_s
    FROM ({_EXAMINED}) JOIN fields USING (delivery_id)
    LEFT JOIN ({EARTH_FIXED_STATIONS}) ON station = lower(left(name, 4))
    WHERE type = 'obs'
)
SELECT delivery_id, claimed AS station,
    [
        problem FOR problem IN [
            if(compared.station IS NULL, 'unlisted_station', NULL),
            if(lower(left(marker, 4)) != claimed, 'other_marker', NULL),
            if(stated_receiver != receiver, 'other_receiver', NULL),
            if(place_error_m > 1000, 'other_place', NULL),
            if(start_error_s != 0, 'other_start', NULL)
        ] IF problem IS NOT NULL
    ] AS problems,
    marker, stated_receiver, place_error_m, start_error_s
FROM compared
WHERE len(problems) > 0
"""

# One row per parseable range, with its slot, its record's time, and whether that record is the first with that time.
RANGES = f"""
SELECT delivery_id, time, is_first_record, record_no, slot,
    if(shift = 0, line[:3], substr(record, 30 + 3 * slot, 3)) AS satellite,
    try_cast(substr(line, 4 - 3 * shift, 14) AS DOUBLE) AS range_m
FROM (
    SELECT *, record_no + slot AS line_no
    FROM (
        SELECT delivery_id, time, shift, line AS record, line_no AS record_no,
            line_no = min(line_no) OVER (PARTITION BY delivery_id, time) AS is_first_record,
            unnest(generate_series(1, try_cast(substr(line, 33 - 3 * shift, 3) AS INT))) AS slot
        FROM ({RECORDS})
        WHERE kind = 'observation'
    )
    WHERE length(record) >= 35 - 3 * shift
)
JOIN ({LINES}) USING (delivery_id, line_no)
WHERE length(line) >= 17 - 3 * shift AND isfinite(range_m)
"""

# Matches `splice_observations` only if `incoming_files` includes the unpacked archives, as SQL can't unpack them.
SPLICED_RANGES = f"""
SELECT lower(left(name, 4)) AS station, time AS timestamp, satellite,
    first(range_m ORDER BY arrived_at, delivery_id, record_no, slot) AS range_m,
    count(*) AS copies, count(DISTINCT range_m) > 1 AS conflict
FROM ({RANGES}) JOIN ({_EXAMINED}) USING (delivery_id)
WHERE type = 'obs' AND length(satellite) = 3
GROUP BY ALL
"""

# One row per orbit line, with its time and its four numeric fields as a list.
ORBIT_LINES = rf"""
SELECT l.delivery_id, l.line_no, time, l.line[2:4] AS satellite,
    try_cast(regexp_extract_all(l.line[5:], '\S+')[:4] AS DOUBLE[]) AS numbers
FROM ({LINES}) l
ASOF JOIN (FROM ({RECORDS}) WHERE kind = 'orbit') r ON l.delivery_id = r.delivery_id AND l.line_no > r.line_no
WHERE l.line LIKE 'P___ %' AND list_count(numbers) = 4
"""

# The ranges and orbit lines that `single_point_fixes` uses to estimate positions.
SIGHTINGS = f"""
SELECT delivery_id, time, numbers, arg_min(range_m, slot) AS range_m
FROM (FROM ({RANGES}) WHERE is_first_record)
JOIN (
    SELECT time, satellite, first(numbers ORDER BY delivery_id, line_no) AS numbers
    FROM ({ORBIT_LINES})
    WHERE numbers[4] < 999999
    GROUP BY ALL
) USING (time, satellite)
GROUP BY delivery_id, time, satellite, numbers
"""

SATELLITE_COVERAGE = rf"""
SELECT make_timestamp(time * 1000000)::DATE AS day, satellite, count(DISTINCT station) AS stations,
    count(station) AS ranges, count(DISTINCT time) FILTER (station IS NULL) AS orbit_epochs,
    count(DISTINCT time) FILTER (numbers[4] < 999999) AS clock_epochs
FROM (
    SELECT time, satellite, lower(left(split_part(source_path, '/', -1), 4)) AS station
    FROM ({RANGES}) JOIN incoming_files USING (delivery_id)
    WHERE regexp_full_match(satellite, '[A-Z ][ \d]\d')
    UNION ALL BY NAME
    SELECT time, satellite, numbers FROM ({ORBIT_LINES})
)
GROUP BY ALL
"""
