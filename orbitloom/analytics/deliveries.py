"""Data quality checks on delivered files. Records are processed within each file's row, so no text is shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    sha2,
    struct,
    unhex,
    unix_seconds,
    when,
)

from orbitloom.functions import records
from orbitloom.functions.geodesy import geodetic_to_ecef, euclidean_distance_m
from orbitloom.functions.names import base_name, station_of
from orbitloom.functions.sql import all_finite, let
from orbitloom.functions.times import epoch_seconds_to_date
from orbitloom.operators import measurements
from orbitloom.operators.coverage import NAVIGATION_SECTIONS, with_coverage
from orbitloom.operators.quantiles import median, percentile, summarise
from orbitloom.operators.skew import lookup_join
from orbitloom.schemas import FILE_KEY
from orbitloom.sources.scratch import materialise

# Maximum plausible error for an approximate position from a header or a single-point fix.
MAX_POSITION_ERROR_M = 1_000


def with_station(files: DataFrame) -> DataFrame:
    """Add a `station` column parsed from the delivered file's name."""
    return files.withColumn("station", station_of(base_name("source_path")))


def get_navigation_section_spans(files: DataFrame) -> DataFrame:
    """Return each navigation section's time span and size. `decides` flags the one that sets the catalog span."""
    sections = array_compact(
        array(
            *(
                records.summarise_navigation_section("content", kind)
                for kind in NAVIGATION_SECTIONS
            )
        )
    )
    exploded = posexplode(
        when(records.may_contain_records("content", *NAVIGATION_SECTIONS), sections)
    ).alias("rank", "found")
    return files.select("delivery_id", exploded).selectExpr(
        "delivery_id", "found.*", "rank = 0 AS decides"
    )


def _identify_files(files: DataFrame) -> DataFrame:
    return (
        with_coverage(files)
        .filter("type IS NOT NULL")
        .withColumn("name", base_name("source_path"))
    )


def find_conflicting_deliveries(files: DataFrame) -> DataFrame:
    """Return files delivered more than once, with the number of distinct SHA-256 content hashes as `versions`."""
    arrival = struct("arrived_at", "delivery_id")
    return (
        _identify_files(files)
        .groupBy(*FILE_KEY, unhex(sha2("content", 256)).alias("digest"))
        .agg(
            count("*").alias("deliveries"),
            F.min(arrival).alias("first"),
            F.max(arrival).alias("last"),
        )
        .groupBy(FILE_KEY)
        .agg(
            expr("sum(deliveries) AS deliveries"),
            expr("count(*) AS versions"),
            expr("min(first).delivery_id AS first_delivery_id"),
            expr("max(last).delivery_id AS last_delivery_id"),
        )
        .filter("deliveries > 1")
    )


def compute_delivery_latency(files: DataFrame) -> DataFrame:
    """Summarise the seconds from each file's last record to its first arrival, per file type and arrival day.

    A run can only use files that have arrived, so the slowest type determines when processing can start.
    """
    delays = materialise(
        _identify_files(files)
        .groupBy(FILE_KEY)
        .agg(unix_seconds(F.min("arrived_at")).alias("arrival"))
        .select(
            "type",
            epoch_seconds_to_date("arrival").alias("day"),
            expr("double(arrival - time_end) AS delay"),
        )
    )
    quantiles = {
        "median_delay_s": median("delay"),
        "p95_delay_s": percentile("delay", 95),
    }
    return summarise(
        delays, ["type", "day"], quantiles, others=[count("*").alias("files")]
    )


def _last_mode_index_sql(values: str) -> str:
    """Build SQL for the last index of the mode of a sorted array. Ties resolve to the smallest value."""
    run_ends = f"array_compact(transform({values}, (value, i) -> if(value <=> get({values}, i + 1), NULL, i)))"
    runs = "transform(ends, (last, i) -> named_struct('rarity', coalesce(get(ends, i - 1), -1) - last, 'last', last))"
    return let("ends", run_ends, f"array_min({runs}).last")


def compute_observation_file_quality(files: DataFrame) -> DataFrame:
    """Return the sampling interval, gaps, out-of-order count and mean satellite count per file with observations.

    The interval is the most frequent step between distinct timestamps; any longer step is a gap.
    """
    times = records.extract_record_times("content", "observation")
    counts = records.extract_satellite_counts("content")
    return (
        files.select(
            "delivery_id",
            inline(array(struct(times.alias("times"), counts.alias("counts")))),
        )
        .filter("size(times) > 0")
        .selectExpr("*", "sort_array(array_distinct(times)) AS epochs")
        .selectExpr(
            "*",
            "sort_array(transform(slice(epochs, 2, size(epochs)), (t, i) -> t - epochs[i])) AS steps",
        )
        .selectExpr("*", f"{_last_mode_index_sql('steps')} AS usual")
        .selectExpr(
            "delivery_id",
            "bigint(size(times)) AS records",
            "bigint(size(epochs)) AS epochs",
            "bigint(size(filter(times, (t, i) -> t < get(times, i - 1)))) AS out_of_order",
            "get(steps, usual) AS interval_s",
            "array_max(steps) AS longest_step_s",
            "bigint(coalesce(size(steps) - 1 - usual, 0)) AS gaps",
            "try_divide(aggregate(counts, 0D, (total, n) -> total + n), size(counts)) AS mean_satellites",
        )
    )


def _parse_headers(files: DataFrame) -> DataFrame:
    """Parse each observation file's header. Missing, blank and malformed fields are null."""
    marker, receiver_info, approx_position = (
        records.extract_header_field("content", label)
        for label in ("MARKER NAME", "REC # / TYPE", "APPROX POSITION XYZ")
    )
    return (
        with_station(with_coverage(files).filter("type = 'obs'"))
        .withColumns(
            {"marker": marker, "equipment": receiver_info, "place": approx_position}
        )
        .select(
            "delivery_id",
            "station",
            expr("nullif(trim(marker), '') AS marker"),
            expr("nullif(trim(substr(equipment, 21, 20)), '') AS stated_receiver"),
            expr(
                "transform(array(1, 15, 29), start -> try_cast(substr(place, start, 14) AS DOUBLE)) AS place"
            ),
            (
                records.extract_header_time("content", "TIME OF FIRST OBS")
                - col("time_start")
            ).alias("start_error_s"),
        )
    )


def audit_headers(files: DataFrame, stations: DataFrame) -> DataFrame:
    """Return observation files whose header is inconsistent with their name, records or the station registry."""
    surveyed_ecef = when(
        expr(all_finite("latitude", "longitude", "height")),
        geodetic_to_ecef("latitude", "longitude", "height"),
    )
    registry = stations.select(
        "station",
        "receiver",
        surveyed_ecef.alias("known_place"),
        lit(True).alias("listed"),
    )
    checks = {
        "unlisted_station": col("listed").isNull(),
        "other_marker": station_of("marker") != col("station"),
        "other_receiver": col("stated_receiver") != col("receiver"),
        "other_place": col("place_error_m") > MAX_POSITION_ERROR_M,
        "other_start": col("start_error_s") != 0,
    }
    return (
        lookup_join(_parse_headers(files), registry, ["station"], "left")
        .withColumn("place_error_m", euclidean_distance_m("place", "known_place"))
        .withColumn(
            "problems",
            array_compact(
                array(*(when(failed, name) for name, failed in checks.items()))
            ),
        )
        .filter("size(problems) > 0")
        .select(
            "delivery_id",
            "station",
            "problems",
            "marker",
            "stated_receiver",
            "place_error_m",
            "start_error_s",
        )
    )


def compute_satellite_coverage(files: DataFrame) -> DataFrame:
    """Count tracking stations, range measurements, orbit epochs and clock epochs per day and satellite.

    A precise solution cannot use ranges to a satellite that lacks orbit or clock data.
    """
    group_keys = [epoch_seconds_to_date("timestamp").alias("day"), "satellite"]
    tracking_counts = (
        measurements.ranges(
            measurements.observation_records(with_station(files), "station")
        )
        .filter("satellite RLIKE r'^[A-Z ][ \\d]\\d\\z'")
        .groupBy(group_keys)
        .agg(count_distinct("station").alias("stations"), count("*").alias("ranges"))
    )
    ephemeris_counts = (
        measurements.orbit_lines(files)
        .groupBy("timestamp", "satellite")
        .agg(expr("count(clock_us) > 0 AS has_clock"))
        .groupBy(group_keys)
        .agg(
            count("*").alias("orbit_epochs"),
            count_if("has_clock").alias("clock_epochs"),
        )
    )
    return tracking_counts.join(ephemeris_counts, ["day", "satellite"], "full").fillna(
        0
    )
