"""Accuracy metrics for stored positions by station, profile, day and region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile_approx

from orbitloom.analytics.offsets import (
    BEST_FIX,
    DIRECTIONS,
    get_valid_fixes,
    with_position_labels,
    offsets,
)
from orbitloom.functions.geodesy import distance_m
from orbitloom.functions.names import stem_of
from orbitloom.functions.solutions import is_precise
from orbitloom.functions.times import DAY, HOUR
from orbitloom.operators.quantiles import percentile, summarise

PRECISE_PROFILE = "PPP.conf"
MAP_CELL_DEGREES = 5
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000
# 95% thresholds for the squared Mahalanobis distance of normally distributed errors, in one and two dimensions.
CHI_SQUARE_95 = {"vertical": 3.841, "horizontal": 5.991}


def compute_daily_station_positions(
    positions: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the inverse-variance weighted mean offset and its sigma per station, profile and day."""
    stddev_columns = {"north": "sdn_m", "east": "sde_m", "up": "sdu_m"}
    weights = {
        direction: f"(1 / {name} / {name})"
        for direction, name in stddev_columns.items()
    }
    means = (
        f"try_divide(sum({name} * {weight}), sum({weight})) AS {name}_m"
        for name, weight in weights.items()
    )
    sigmas = (
        f"pow(sum({weight}), -0.5) AS sigma_{name}_m"
        for name, weight in weights.items()
    )
    return (
        offsets(positions.filter("sdn_m > 0 AND sde_m > 0 AND sdu_m > 0"), stations)
        .groupBy("station", "profile", "day")
        .agg(*map(F.expr, ("count(*) AS fixes", *means, *sigmas)))
    )


def compute_position_accuracy(positions: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the bias, RMS and exact 95th percentile of the offsets per station and profile."""
    group_keys = ["station", "profile"]
    agg_exprs = [
        "count(*) AS fixes",
        *(f"avg({direction}) AS bias_{direction}_m" for direction in DIRECTIONS),
        *(
            f"sqrt(avg({name} * {name})) AS rms_{name}_m"
            for name in ("horizontal", "up")
        ),
    ]
    return summarise(
        offsets(positions, stations).select(*group_keys, *DIRECTIONS, "horizontal"),
        group_keys,
        {"p95_horizontal_m": percentile("horizontal", 95)},
        others=[F.expr(expr) for expr in agg_exprs],
        superset=with_position_labels(positions),
    )


def compare_profiles(
    positions: DataFrame, baseline: str = PRECISE_PROFILE
) -> DataFrame:
    """Compare each other profile's positions with the `baseline` profile, joined on file stem and timestamp."""
    fixes = get_valid_fixes(positions).withColumn("stem", stem_of("name"))
    join_keys = ["stem", "timestamp"]
    baseline_fixes = (
        fixes.filter(col("profile") == baseline)
        .groupBy(join_keys)
        .agg(F.expr(f"min({BEST_FIX}) AS precise"))
    )
    other_profiles = fixes.filter(col("profile") != baseline).groupBy(
        *join_keys, "station", "profile"
    )
    distance = distance_m(
        "other.latitude", "other.longitude", "precise.latitude", "precise.longitude"
    )
    return (
        other_profiles.agg(F.expr(f"min({BEST_FIX}) AS other"))
        .join(baseline_fixes, join_keys)
        .withColumn("distance", distance)
        .withColumn("rise", F.expr("other.height - precise.height"))
        .groupBy("station", "profile")
        .agg(
            F.expr("count(*) AS matches"),
            F.expr("avg(distance) AS mean_distance_m"),
            F.expr("max(distance) AS max_distance_m"),
            F.expr("avg(rise) AS mean_height_diff_m"),
            F.expr("sqrt(avg(rise * rise)) AS rms_height_diff_m"),
        )
    )


def compute_quality_rollup(positions: DataFrame) -> DataFrame:
    """Roll up fix, station, satellite and precision metrics by profile, day and solution type, with subtotals.

    Fixes are pre-aggregated per station so the rollup does not duplicate them for each grouping level.
    """
    return (
        get_valid_fixes(positions)
        .groupBy("profile", "day", "q", "station")
        .agg(
            count("*").alias("n"),
            count_if(is_precise()).alias("precise"),
            F.sum("ns").alias("ns"),
            F.sum("sdu_m").alias("sdu_m"),
        )
        .rollup("profile", "day", "q")
        .agg(
            F.expr(
                "elt(bit_count(grouping_id()) + 1, 'kind', 'day', 'profile', 'all') AS level"
            ),
            F.expr("sum(n) AS fixes"),
            F.expr("count(DISTINCT station) AS stations"),
            F.expr("sum(ns) / sum(n) AS mean_satellites"),
            F.expr("sum(sdu_m) / sum(n) AS mean_sdu_m"),
            F.expr("sum(precise) / sum(n) AS precise_share"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def build_accuracy_map(positions: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate position errors by profile, station grid cell and UTC hour."""
    cell_origin_sql = f"try_cast(double(floor({{}} / {MAP_CELL_DEGREES})) * {MAP_CELL_DEGREES} AS INT)"
    return (
        offsets(positions, stations)
        .groupBy(
            "profile",
            F.expr(cell_origin_sql.format("station_latitude")).alias("cell_lat"),
            F.expr(cell_origin_sql.format("station_longitude")).alias("cell_lon"),
            F.expr(f"int(pmod(timestamp, {DAY}) DIV {HOUR})").alias("utc_hour"),
        )
        .agg(
            F.expr("count(*) AS fixes"),
            F.expr("count(DISTINCT station) AS stations"),
            F.expr("avg(up) AS mean_up_m"),
            F.expr("sqrt(avg(horizontal * horizontal)) AS rms_horizontal_m"),
        )
    )


def compute_error_percentiles(positions: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the approximate 50th, 95th and 99th percentiles of horizontal error per profile and day."""
    percents = (50, 95, 99)
    estimates = percentile_approx(
        "horizontal", [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    return (
        offsets(positions, stations)
        .groupBy("profile", "day")
        .agg(
            count("*").alias("fixes"),
            *(estimates[i].alias(f"p{p}_m") for i, p in enumerate(percents)),
        )
    )


def compute_precision_calibration(
    positions: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the fraction of fixes within their reported 95% confidence bounds, per profile and solution type.

    Values well below 0.95 mean the solver underestimates its uncertainty, so weights and thresholds based on
    its standard deviations are unreliable. Fixes with an invalid covariance are counted as `unusable` and
    excluded from the fractions.
    """
    determinant = "pow(sdn_m * sde_m, 2) - pow(covariance, 2)"
    numerator = (
        "pow(north * sde_m, 2) - 2 * covariance * north * east + pow(east * sdn_m, 2)"
    )
    mahalanobis_sq = {
        "horizontal": f"({numerator}) / ({determinant})",
        "vertical": "pow(up / sdu_m, 2)",
    }
    coverage_exprs = (
        F.expr(
            f"avg(if(usable, int({distance_sq} <= {CHI_SQUARE_95[name]}), NULL)) AS {name}_share"
        )
        for name, distance_sq in mahalanobis_sq.items()
    )
    return (
        offsets(positions, stations)
        .withColumn("covariance", F.expr("sdne_m * abs(sdne_m)"))
        .withColumn("usable", F.expr(f"least(sdn_m, sde_m, sdu_m, {determinant}) > 0"))
        .groupBy("profile", "q")
        .agg(
            F.expr("count(*) AS fixes"),
            F.expr("count_if(NOT usable) AS unusable"),
            *coverage_exprs,
        )
    )
