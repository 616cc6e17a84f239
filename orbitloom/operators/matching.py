"""Match catalog files by time span to build the five inputs of a solver run.

Spans are heavily skewed, since all daily files for a day start and end at the same second. The time
predicates are therefore evaluated on distinct spans, using equi-joins on hour and day buckets, and files
are joined back only to matching spans. No file pair is generated unless it is in the result. For reports
that need only counts, see `tallies`.
"""

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    posexplode,
    row_number,
    when,
)

from orbitloom.functions.names import stem
from orbitloom.functions.times import DAY, to_period_index, periods_between
from orbitloom.operators.skew import (
    lookup_join,
    get_chunk_size,
    salted_join,
    repartition_across_cores,
)
from orbitloom.schemas import CATALOG_SCHEMA, INT, STRING, build_schema
from orbitloom.sources.scratch import Steps

# An observation file and its navigation file must end less than this many seconds apart.
END_TOLERANCE_S = 3600
# Maximum number of salted join keys for the files of one span and for the windows of one day, respectively.
NUM_SALTS = 256
_NUM_DAY_SALTS = 32

WINDOW_COLUMNS = ["rover_time_start", "rover_time_end"]
ROVER_PAIR_COLUMNS = ["name", "nav_path", "obs_path", *WINDOW_COLUMNS]
PRODUCT_PATH_COLUMNS = ["clk_path", "sp3_path", "ionex_path"]
SET_SPAN_COLUMNS = ["sat_time_start", "sat_time_end"]
JOB_INPUT_COLUMNS = [
    "name",
    "nav_path",
    "obs_path",
    *PRODUCT_PATH_COLUMNS,
    *WINDOW_COLUMNS,
]
JOB_INPUT_SCHEMA = build_schema(
    **{name: INT if name in WINDOW_COLUMNS else STRING for name in JOB_INPUT_COLUMNS}
)

FILE_TYPE_BY_ROLE = {
    "obs": "obs",
    "nav": "rinex",
    "clk": "clk",
    "sp3": "sp3",
    "ionex": "ionex",
}
ROLES = tuple(FILE_TYPE_BY_ROLE)
PRODUCT_TYPES = ("clk", "sp3", "ionex")
_ROVER_ROLES = ("nav", "obs")


def _flag_catalog_entries(catalog: DataFrame, is_new: bool = False) -> DataFrame:
    """Return catalog rows with an `is_new` flag, which is propagated through matching."""
    return catalog.selectExpr(*CATALOG_SCHEMA.names, f"{is_new} AS is_new")


def _files(entries: DataFrame, role: str) -> DataFrame:
    """Select the entries of a role's file type, add a salt and prefix the columns with the role."""
    return entries.filter(f"type = '{FILE_TYPE_BY_ROLE[role]}'").selectExpr(
        f"name AS {role}_name",
        f"path AS {role}_path",
        f"time_start AS {role}_start",
        f"time_end AS {role}_end",
        f"is_new AS {role}_new",
        f"pmod(hash(name, path), {NUM_SALTS}) AS {role}_salt",
    )


def _span_key(role: str) -> list[str]:
    return [f"{role}_start", f"{role}_end", f"{role}_new"]


def _distinct_spans(entries: DataFrame, role: str) -> DataFrame:
    """The distinct spans of a role, each with the salts of its files, dealt into lots."""
    chunk_count_sql = f"least({NUM_SALTS}, ceil(count(*) / {get_chunk_size(entries.sparkSession)})) AS lot_count"
    # Sort for determinism, so a retried task produces identical rows and partitions them the same way.
    chunks_sql = "transform(sequence(0, lot_count - 1), lot -> sort_array(filter(salts, salt -> salt % lot_count = lot)))"
    return (
        _files(entries, role)
        .groupBy(_span_key(role))
        .agg(collect_set(f"{role}_salt").alias("salts"), expr(chunk_count_sql))
        .selectExpr(*_span_key(role), f"{chunks_sql} AS {role}_lots")
    )


def _join_rover_files(matches: DataFrame, entries: DataFrame) -> DataFrame:
    """Join matched spans back to their navigation and observation files.

    One match can expand to millions of file pairs, so it is first split into chunk pairs and repartitioned
    across tasks. Only the salts in use are exploded, so salting creates no more rows than the result has.
    """
    for role in _ROVER_ROLES:
        matches = matches.selectExpr(
            f"* EXCEPT ({role}_lots)", f"explode({role}_lots) AS {role}_lot"
        )
    matches = repartition_across_cores(matches)
    for role in _ROVER_ROLES:
        salted = matches.selectExpr(
            f"* EXCEPT ({role}_lot)", f"explode({role}_lot) AS {role}_salt"
        )
        matches = salted.join(_files(entries, role), [*_span_key(role), f"{role}_salt"])
    return matches.withColumnRenamed("obs_name", "name")


def _overlap_window() -> list[Column]:
    """Return the overlap bounds of an observation and a navigation file. The start may be after the end."""
    return [
        expr("greatest(obs_start, nav_start) AS rover_time_start"),
        expr("least(obs_end, nav_end) AS rover_time_end"),
    ]


def matching_end_range(end: str) -> tuple[Column, Column]:
    """Return the inclusive range of end times that can pair with a file ending at `end`."""
    end_time = col(end).cast("long")
    return end_time - (END_TOLERANCE_S - 1), end_time + (END_TOLERANCE_S - 1)


def band_join(observations: DataFrame, navigation: DataFrame, *keys: str) -> DataFrame:
    """Band join on `obs_start`, `obs_end`, `nav_start`, `nav_end` and any equi-join `keys`, and add the overlap window.

    Each observation has one bucket, and each navigation row is replicated to all buckets within its tolerance.
    """
    observations = observations.withColumn(
        "bucket", to_period_index("obs_end", END_TOLERANCE_S)
    )
    navigation = navigation.withColumn(
        "bucket",
        explode(periods_between(*matching_end_range("nav_end"), END_TOLERANCE_S)),
    )
    return (
        salted_join(
            observations,
            navigation,
            ["bucket", *keys],
            deal_by=["obs_start", "obs_end"],
        )
        .filter(
            f"obs_start >= nav_start AND abs(bigint(obs_end) - nav_end) < {END_TOLERANCE_S}"
        )
        .select("*", *_overlap_window())
    )


def containment_join(df: DataFrame, start: str, end: str, sets: DataFrame) -> DataFrame:
    """Join rows to the product sets that start no later than `start` and end no earlier than `end`.

    This is an equi-join on days, salted because one day can hold most windows. A normal window is joined on
    its start day. An inverted window can satisfy both predicates even though its start is outside the set,
    but then some day between its end and its start is inside, so it is joined on all of those days. To avoid
    duplicates, a match is kept only on the first day that both sides share.
    """
    window_days = posexplode(periods_between(least(start, end), start, DAY))
    set_days = posexplode(
        periods_between(least(*SET_SPAN_COLUMNS), greatest(*SET_SPAN_COLUMNS), DAY)
    )
    hashed_salt = expr(f"pmod(hash({start}, {end}), {_NUM_DAY_SALTS}) AS day_salt")
    exploded_salts = expr(f"explode(sequence(0, {_NUM_DAY_SALTS - 1})) AS day_salt")
    salted_windows = df.select(
        "*", window_days.alias("days_into_window", "day"), hashed_salt
    )
    replicated_sets = sets.select("*", set_days.alias("days_into_set", "day")).select(
        "*", exploded_salts
    )
    return (
        salted_windows.join(replicated_sets, ["day", "day_salt"])
        .filter(
            f"{start} >= sat_time_start AND {end} <= sat_time_end AND (days_into_window = 0 OR days_into_set = 0)"
        )
        .drop("day", "day_salt", "days_into_window", "days_into_set")
    )


def _chunk_product_sets(entries: DataFrame) -> DataFrame:
    """Build product sets with a chunk of paths per role. Three chunks expand to as many rows as two rover chunks."""
    chunk_size = round(get_chunk_size(entries.sparkSession) ** (2 / 3))

    def chunk_paths(role: str, *extra_keys: str) -> DataFrame:
        files = _files(entries, role).withColumnRenamed(
            f"{role}_start", "sat_time_start"
        )
        files = files.withColumnRenamed("ionex_end", "sat_time_end")
        keys = ["sat_time_start", f"{role}_new", *extra_keys]
        chunk_id = ceil(
            row_number().over(Window.partitionBy(keys).orderBy(f"{role}_path"))
            / chunk_size
        )
        paths = expr(f"sort_array(collect_list({role}_path)) AS {role}_path")
        return (
            files.withColumn("lot", chunk_id)
            .groupBy(*keys, "lot")
            .agg(paths)
            .drop("lot")
        )

    joined = (
        chunk_paths("ionex", "sat_time_end")
        .join(chunk_paths("clk"), "sat_time_start")
        .join(chunk_paths("sp3"), "sat_time_start")
    )
    return joined.selectExpr(
        *PRODUCT_PATH_COLUMNS,
        *SET_SPAN_COLUMNS,
        "clk_new OR sp3_new OR ionex_new AS set_new",
    )


def _explode_product_chunks(matches: DataFrame) -> DataFrame:
    """Explode the product chunks into one row per combination of paths."""
    for path_col in PRODUCT_PATH_COLUMNS:
        matches = matches.withColumn(path_col, explode(path_col))
    return matches


def _match_rover_spans(entries: DataFrame) -> DataFrame:
    return band_join(_distinct_spans(entries, "obs"), _distinct_spans(entries, "nav"))


def join_covering_sets(observations: DataFrame, sets: DataFrame) -> DataFrame:
    """Join observations to each product set that could cover their overlap with a navigation file.

    That navigation file must end between `first_end` and `last_end`.
    """
    first_end, last_end = matching_end_range("obs_end")
    covered = containment_join(
        observations.withColumn("first_end", first_end), "obs_start", "first_end", sets
    )
    covers_whole_file = expr("obs_end <= sat_time_end")
    return covered.withColumn(
        "last_end", when(covers_whole_file, last_end).otherwise(col("sat_time_end"))
    )


def candidate_set_spans(target_files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the possible spans of the catalog's product sets that include a file from `target_files`."""
    starts = target_files.filter(f"type IN {PRODUCT_TYPES}").select("time_start")
    ionex_files = catalog.filter("type = 'ionex'").join(
        starts, "time_start", "left_semi"
    )
    return (
        ionex_files.select("time_start", "time_end").distinct().toDF(*SET_SPAN_COLUMNS)
    )


def _job_inputs_involving(
    target_files: DataFrame, other_files: DataFrame, steps: Steps
) -> DataFrame:
    """Return the job inputs from the union of both catalogs that use at least one of `target_files`.

    Observations are `affected` if they are target files or are covered by a set with a target product. Only those
    are joined to all navigation spans. The rest are joined only to target spans, so unrelated history is never paired.
    """
    entries = _flag_catalog_entries(other_files).unionByName(
        _flag_catalog_entries(target_files, is_new=True)
    )
    spans = _distinct_spans(entries, "obs")
    join_keys = ["obs_start", "obs_end"]
    covered = join_covering_sets(
        spans, candidate_set_spans(target_files, entries)
    ).selectExpr(*join_keys, "true AS affected")
    observations = lookup_join(spans, covered.distinct(), join_keys, "left")
    observations = steps.materialise(
        observations.withColumn("affected", coalesce("affected", "obs_new"))
    )
    navigation = _distinct_spans(entries, "nav").selectExpr(
        "*", "explode(array_distinct(array(true, NOT nav_new))) AS affected"
    )
    matches = containment_join(
        band_join(observations, navigation, "affected"),
        *WINDOW_COLUMNS,
        _chunk_product_sets(entries),
    )
    return _explode_product_chunks(
        _join_rover_files(matches.filter("obs_new OR nav_new OR set_new"), entries)
    ).select(*JOB_INPUT_COLUMNS)


def filter_observed_since(catalog: DataFrame, day: date) -> DataFrame:
    """Filter out the catalog's observation files that start before `day`."""
    return catalog.filter(
        f"type != 'obs' OR time_start >= {calendar.timegm(day.timetuple())}"
    )


def product_sets(catalog: DataFrame) -> DataFrame:
    """Return all combinations of clock, orbit and ionosphere files with the same start, using the ionosphere file's span."""
    return _explode_product_chunks(
        repartition_across_cores(_chunk_product_sets(_flag_catalog_entries(catalog)))
    ).select(*PRODUCT_PATH_COLUMNS, *SET_SPAN_COLUMNS)


def rover_pairs(catalog: DataFrame) -> DataFrame:
    """Pair each observation file with every navigation file that starts no later and ends within an hour of it."""
    entries = _flag_catalog_entries(catalog)
    return _join_rover_files(_match_rover_spans(entries), entries).select(
        *ROVER_PAIR_COLUMNS
    )


def rover_pairs_by_stem(catalog: DataFrame) -> DataFrame:
    """Pair each observation file with the navigation files that share its stem and start and end no earlier."""
    observations, navigation = (
        _files(_flag_catalog_entries(catalog), role).withColumn(
            "stem", stem(f"{role}_name")
        )
        for role in ("obs", "nav")
    )
    return (
        salted_join(
            observations,
            navigation,
            ["stem"],
            deal_by=["obs_path", "obs_start", "obs_end"],
        )
        .filter("obs_start <= nav_start AND obs_end <= nav_end")
        .select(
            col("obs_name").alias("name"), "nav_path", "obs_path", *_overlap_window()
        )
    )


def job_inputs(catalog: DataFrame) -> DataFrame:
    """Join each rover pair to every product set that covers its window. Duplicate files produce duplicate rows."""
    entries = _flag_catalog_entries(catalog)
    matches = containment_join(
        _match_rover_spans(entries), *WINDOW_COLUMNS, _chunk_product_sets(entries)
    )
    return _explode_product_chunks(_join_rover_files(matches, entries)).select(
        *JOB_INPUT_COLUMNS
    )


def new_job_inputs(
    new_files: DataFrame, existing_files: DataFrame, steps: Steps
) -> DataFrame:
    """Return the distinct job inputs produced by both catalogs combined but not by `existing_files` alone.

    Both inputs are read several times and should be deduplicated, as duplicate rows only add work.
    """
    candidates = _job_inputs_involving(new_files, existing_files, steps).distinct()
    # Only an existing row with the same path as a new one can have produced an identical job before.
    same_path_files = existing_files.join(
        new_files.select("type", "path"), ["type", "path"], "left_semi"
    )
    if same_path_files.isEmpty():
        return candidates
    return candidates.join(
        _job_inputs_involving(same_path_files, existing_files, steps),
        JOB_INPUT_COLUMNS,
        "left_anti",
    )
