"""Find the stations within a radius of many query points, without a cross join.

Space is divided into a grid of cubes in Earth-centred coordinates, so the poles and the antimeridian need no
special handling. Each point is exploded into one *probe* row for each of the eight surrounding cubes and is
compared only with the stations there. A dense cube is tested by its bounding box instead: if that lies within
the radius, its stations are counted in bulk. It is subdivided only if it straddles the radius or comes within
the probe's `horizon`, an upper bound on the distance to the two nearest sites.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    nth_value,
    pmod,
    stack,
    struct,
    when,
)

from orbitloom.functions.geodesy import to_cartesian, chord_m, distance_m
from orbitloom.operators.skew import lookup_join, split_by_group_size
from orbitloom.sources.scratch import materialise

# A cube with more distinct sites than this is considered dense.
MAX_SITES_PER_CUBE = 256
# Numerical tolerance for whole-cube radius checks, and the cube size at which subdivision stops.
_MARGIN_M = 0.001

_LOCATION_COLUMNS = ["latitude", "longitude"]
_AXES = ("x", "y", "z")
_CUBE_COLUMNS = [f"cube_{axis}" for axis in _AXES]


def _explode_adjacent_cubes(start_indexes: Iterable[str]) -> Column:
    """Return a generator column for the 2 x 2 x 2 cubes that start at the given indexes."""
    corners = product(*((index, f"{index} + 1") for index in start_indexes))
    return stack(
        lit(8), *(expr(index) for corner in corners for index in corner)
    ).alias(*_CUBE_COLUMNS)


def _norm_sql(components: Iterable[str]) -> str:
    # Square by multiplying, because Spark's `pow` calls into native code.
    return f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"


def _chord_distance_sql() -> str:
    return _norm_sql(f"site_{axis} - {axis}" for axis in _AXES)


def _distance_to_site() -> Column:
    return distance_m(*_LOCATION_COLUMNS, "site.latitude", "site.longitude")


def _group_stations_by_site(stations: DataFrame) -> DataFrame:
    """Group stations with identical coordinates into one site, with their count and two smallest codes."""
    min_codes = stations.groupBy(_LOCATION_COLUMNS).agg(F.min("station").alias("code"))
    return (
        lookup_join(
            stations.select("station", *_LOCATION_COLUMNS), min_codes, _LOCATION_COLUMNS
        )
        .groupBy(*_LOCATION_COLUMNS, "code")
        .agg(
            expr("min(nullif(station, code)) AS second_code"),
            expr("count(*) AS stations"),
        )
        .select(
            struct("code", "second_code", *_LOCATION_COLUMNS).alias("site"),
            "stations",
            *(
                value.alias(f"site_{axis}")
                for axis, value in to_cartesian(*_LOCATION_COLUMNS).items()
            ),
        )
    )


def _with_cube_indexes(sites: DataFrame, side_m: float) -> DataFrame:
    return sites.withColumns(
        {f"cube_{axis}": floor(col(f"site_{axis}") / side_m) for axis in _AXES}
    )


def _join_candidate_sites(
    probes: DataFrame, sites: DataFrame, radius_m: float
) -> DataFrame:
    """Join probes to the sites in their cubes that are not yet counted or are nearest-neighbour candidates.

    A site is `inside` if it lies clearly within the radius, so the great-circle distance check can be skipped.
    """
    distance_sql = _chord_distance_sql()
    flags = (
        f"{distance_sql} <= horizon AS may_be_nearest",
        f"{distance_sql} <= {chord_m(radius_m) - _MARGIN_M} AS inside",
    )
    pairs = probes.join(sites, _CUBE_COLUMNS).selectExpr("*", *flags)
    return pairs.filter(
        f"(may_be_nearest OR NOT counted) AND {distance_sql} <= {chord_m(radius_m) + _MARGIN_M}"
    )


def _join_bounding_boxes(
    probes: DataFrame, sites: DataFrame, radius_m: float
) -> DataFrame:
    """Join probes to the bounding boxes of their cubes, pruning boxes entirely outside the radius.

    A box is `inside` if it lies entirely within the radius of the query point and of each of its own sites.
    """
    bounds = (
        f"{aggregate}(site_{axis}) AS {aggregate}_{axis}"
        for axis in _AXES
        for aggregate in ("min", "max")
    )
    site_stats = ("min(site) AS site", "count(*) AS sites", "sum(stations) AS stations")
    nearest = _norm_sql(
        f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0)" for axis in _AXES
    )
    farthest = _norm_sql(
        f"greatest({axis} - min_{axis}, max_{axis} - {axis})" for axis in _AXES
    )
    diagonal = _norm_sql(f"max_{axis} - min_{axis}" for axis in _AXES)
    return (
        lookup_join(
            probes,
            sites.groupBy(_CUBE_COLUMNS).agg(*map(expr, (*site_stats, *bounds))),
            _CUBE_COLUMNS,
        )
        .selectExpr(
            *probes.columns,
            "site",
            "sites",
            "stations",
            f"{nearest} - {_MARGIN_M} AS nearest",
            f"{farthest} + {_MARGIN_M} AS farthest",
            f"greatest({farthest}, {diagonal}) + {_MARGIN_M} <= {chord_m(radius_m)} AS inside",
        )
        .filter(f"nearest <= {chord_m(radius_m)}")
    )


def _tighten_bound_from_boxes(boxes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cap `horizon` at the far corner of any box with multiple sites, and at the second nearest representative site."""
    site_distance = _distance_to_site() + _MARGIN_M
    window = (
        Window.partitionBy(*keys)
        .orderBy(site_distance)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    bounds = (expr("min(if(sites > 1, farthest, NULL))"), nth_value(site_distance, 2))
    return boxes.withColumn(
        "horizon", least("horizon", *(bound.over(window) for bound in bounds))
    )


def _tighten_bound_from_sites(
    boxes: DataFrame, keys: Sequence[str], sites: DataFrame
) -> DataFrame:
    """Hash the sites into two buckets and cap `horizon` at the larger of their minimum distances.

    This bound covers two sites, needs only `min` aggregates and prunes most other sites.
    """
    bucketed_sites = sites.withColumn("half", pmod(F.hash("site.code"), lit(2)))
    min_distances = (
        expr(f"min(if(half = {bucket}, {_chord_distance_sql()}, double('infinity')))")
        for bucket in (0, 1)
    )
    pairs = (
        boxes.filter("nearest <= horizon")
        .select(*keys, *_AXES, *_CUBE_COLUMNS)
        .join(bucketed_sites, _CUBE_COLUMNS)
    )
    bounds = pairs.groupBy(*keys).agg(
        (greatest(*min_distances) + _MARGIN_M).alias("bound")
    )
    return boxes.join(bounds, list(keys), "left").withColumn(
        "horizon", least("horizon", "bound")
    )


def _traverse_octree(
    probes: DataFrame,
    keys: Sequence[str],
    sites: DataFrame,
    radius_m: float,
    max_sites: int,
) -> Iterator[DataFrame]:
    """Subdivide dense cubes level by level, yielding the whole boxes and individual sites that match the probes."""
    side_m = 2 * radius_m
    passthrough_columns = probes.drop(*_CUBE_COLUMNS).columns
    while True:
        boxes = materialise(
            _tighten_bound_from_boxes(
                _join_bounding_boxes(probes, sites, radius_m), keys
            )
        )
        yield boxes.filter("inside AND NOT counted").withColumn(
            "may_be_nearest", lit(False)
        )

        boxes_to_search = boxes.filter("NOT inside OR nearest <= horizon").withColumn(
            "counted", col("inside")
        )
        is_dense = (col("sites") > max_sites) & lit(side_m > _MARGIN_M)
        leaves = _tighten_bound_from_sites(
            boxes_to_search.filter(~is_dense), keys, sites
        )
        yield _join_candidate_sites(leaves.select(probes.columns), sites, radius_m)

        dense_boxes = boxes_to_search.filter(is_dense)
        side_m = side_m / 2
        if dense_boxes.isEmpty():
            return
        probes = dense_boxes.select(
            *passthrough_columns,
            _explode_adjacent_cubes(f"2 * {index}" for index in _CUBE_COLUMNS),
        )
        sites = materialise(
            _with_cube_indexes(
                lookup_join(
                    sites,
                    dense_boxes.select(_CUBE_COLUMNS).distinct(),
                    _CUBE_COLUMNS,
                    "left_semi",
                ),
                side_m,
            )
        )


def _union_within_radius(
    candidate_dfs: Iterable[DataFrame],
    passthrough_columns: Sequence[str],
    radius_m: float,
) -> DataFrame:
    is_within_radius = col("inside") | (_distance_to_site() <= radius_m)
    columns = [
        *passthrough_columns,
        "site",
        "if(counted, 0, stations) AS stations",
        "may_be_nearest",
    ]
    return reduce(
        DataFrame.union,
        (df.filter(is_within_radius).selectExpr(*columns) for df in candidate_dfs),
    )


def _aggregate_farther_sites(matches: DataFrame) -> DataFrame:
    """Collapse each point's sites that can't be nearest into one row with a null `site`, using map-side aggregation."""
    masked = matches.withColumn("site", when(col("may_be_nearest"), col("site")))
    return masked.groupBy(masked.drop("stations").columns).agg(
        F.sum("stations").alias("stations")
    )


def find_nearby_stations(
    points: DataFrame,
    keys: Sequence[str],
    stations: DataFrame,
    radius_m: float,
    max_sites: int = MAX_SITES_PER_CUBE,
    find_nearest: bool = True,
) -> DataFrame:
    """Return groups of stations within the radius of each point, counting each station once per point.

    Both inputs have `latitude` and `longitude`, and `keys` must uniquely identify a point. Each row has the
    point's columns, the number of `stations` in the group, which are also all within the radius of each other,
    and a representative `site` (code, second_code, latitude, longitude) with its `distance_m`.

    With `find_nearest`, a point's two nearest sites always get a row flagged `may_be_nearest`, with `stations`
    0 if another row has counted them. The farther sites of dense cubes are then only counted, in one row
    with a null site and distance.
    """
    side_m = 2 * radius_m
    initial_state = {
        "horizon": lit(math.inf if find_nearest else -math.inf),
        "counted": lit(False),
    }
    adjacent_cubes = _explode_adjacent_cubes(
        f"floor({axis} / {side_m} - 0.5)" for axis in _AXES
    )
    probes = points.withColumns(
        to_cartesian(*_LOCATION_COLUMNS) | initial_state
    ).select("*", adjacent_cubes)
    sparse_sites, dense_sites = split_by_group_size(
        materialise(_with_cube_indexes(_group_stations_by_site(stations), side_m)),
        _CUBE_COLUMNS,
        max_sites,
    )
    matches = _union_within_radius(
        [_join_candidate_sites(probes, sparse_sites, radius_m)],
        points.columns,
        radius_m,
    )
    if dense_sites is not None:
        dense_matches = _union_within_radius(
            _traverse_octree(probes, keys, dense_sites, radius_m, max_sites),
            points.columns,
            radius_m,
        )
        matches = matches.unionByName(
            _aggregate_farther_sites(dense_matches) if find_nearest else dense_matches
        )
    return matches.withColumn(
        "distance_m", when(col("site").isNotNull(), _distance_to_site())
    )
