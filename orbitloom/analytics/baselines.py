"""Find short baselines: stations that are close enough for relative positioning."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, floor

from orbitloom.analytics.offsets import BEST_FIX, get_valid_fixes, get_surveyed_stations
from orbitloom.functions.geodesy import (
    EARTH_RADIUS_M,
    to_cartesian,
    chord_m,
    distance_m,
)
from orbitloom.operators.components import with_components
from orbitloom.operators.proximity import MAX_SITES_PER_CUBE, find_nearby_stations
from orbitloom.operators.skew import lookup_join
from orbitloom.sources.scratch import materialise

MAX_BASELINE_M = 20_000.0
# Below this radius, the ids of the grid cells that group stations would overflow a BIGINT.
_MIN_LINK_DISTANCE_M = 20.0

_SESSION_KEYS = ["name", "day"]
_LOCATION_COLUMNS = ["latitude", "longitude"]


def _get_session_start_positions(
    positions: DataFrame, surveyed: DataFrame, radius_m: float
) -> DataFrame:
    """Return the first fix's location per name and day, and whether its own station is within the radius."""
    first_fixes = (
        get_valid_fixes(positions)
        .groupBy(*_SESSION_KEYS, "station")
        .agg(expr(f"min(struct(timestamp, {BEST_FIX} AS fix)).fix AS fix"))
        .select(*_SESSION_KEYS, "station", "fix.latitude", "fix.longitude")
    )
    station_coords = surveyed.selectExpr(
        "station", "struct(latitude, longitude) AS own"
    )
    in_radius = col("own").isNotNull() & (
        distance_m(*_LOCATION_COLUMNS, "own.latitude", "own.longitude") <= radius_m
    )
    return (
        lookup_join(first_fixes, station_coords, ["station"], "left")
        .withColumn("own_in_reach", in_radius)
        .drop("own")
    )


def find_nearest_reference_station(
    positions: DataFrame,
    stations: DataFrame,
    radius_m: float = MAX_BASELINE_M,
    max_sites: int = MAX_SITES_PER_CUBE,
) -> DataFrame:
    """Count other surveyed stations within the radius of the first fix per name and day, and find the nearest."""
    surveyed = get_surveyed_stations(stations)
    sessions = materialise(_get_session_start_positions(positions, surveyed, radius_m))
    # Search once per distinct start location. Keep the two nearest stations, as at most one is the session's own.
    site_codes_sql = (
        "struct(distance_m, site.code), struct(distance_m, site.second_code AS code)"
    )
    candidates_sql = f"if(may_be_nearest, filter(array({site_codes_sql}), rival -> rival.code IS NOT NULL), NULL)"
    two_nearest_sql = f"slice(array_distinct(sort_array(flatten(collect_list({candidates_sql})))), 1, 2) AS nearest"
    neighbours = find_nearby_stations(
        sessions.select(_LOCATION_COLUMNS).distinct(),
        _LOCATION_COLUMNS,
        surveyed,
        radius_m,
        max_sites,
    )
    by_location = neighbours.groupBy(_LOCATION_COLUMNS).agg(
        F.sum("stations").alias("stations"), expr(two_nearest_sql)
    )
    return (
        lookup_join(sessions, by_location, _LOCATION_COLUMNS, "left")
        .withColumn(
            "nearest", expr("get(filter(nearest, rival -> rival.code != station), 0)")
        )
        .withColumn("candidates", expr("coalesce(stations, 0) - bigint(own_in_reach)"))
        .selectExpr(
            *_SESSION_KEYS,
            "candidates",
            "nearest.code AS reference_station",
            "nearest.distance_m",
        )
    )


def _clique_cell_id(latitude: str, longitude: str, radius_m: float) -> Column:
    """Return a location's 3D grid cell id. All points in a cell are within the radius of each other."""
    cell_size = 0.999 * chord_m(radius_m) / math.sqrt(3)
    cells_per_axis = 2 * math.ceil(EARTH_RADIUS_M / cell_size) + 2
    x, y, z = (
        floor(value / cell_size) for value in to_cartesian(latitude, longitude).values()
    )
    return (x * cells_per_axis + y) * cells_per_axis + z


def find_station_subnetworks(
    stations: DataFrame,
    radius_m: float = MAX_BASELINE_M,
    max_sites: int = MAX_SITES_PER_CUBE,
) -> DataFrame:
    """Find connected components of surveyed stations linked by short baselines, labelled by their smallest code.

    Graph nodes are small grid cells rather than stations, so a dense cluster reduces to a few nodes.
    """
    if radius_m < _MIN_LINK_DISTANCE_M:
        raise ValueError(f"the radius must be at least {_MIN_LINK_DISTANCE_M} m")
    surveyed = get_surveyed_stations(stations).select("station", *_LOCATION_COLUMNS)
    adjacency = materialise(
        find_nearby_stations(
            surveyed, ["station"], surveyed, radius_m, max_sites, find_nearest=False
        )
        .groupBy(
            "station", _clique_cell_id(*_LOCATION_COLUMNS, radius_m).alias("source")
        )
        .agg(
            expr("sum(stations) - 1 AS neighbours"),
            collect_set(
                _clique_cell_id("site.latitude", "site.longitude", radius_m)
            ).alias("targets"),
        )
    )
    edges = adjacency.selectExpr("source", "explode(targets) AS target")
    members = with_components(adjacency.drop("targets"), "source", edges)
    subnetworks = members.groupBy("component").agg(
        F.min("station").alias("subnetwork"), count("*").alias("members")
    )
    return lookup_join(members, subnetworks, ["component"]).select(
        "station", "subnetwork", "members", "neighbours"
    )
