"""Base views of stored positions, shared by the other reports.

A *fix* is a position with no NaN or infinite values. A station is *surveyed* if it has three finite
coordinates in the station registry. Only fixes from surveyed stations have *offsets*: metres north, east
and up from the surveyed position.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orbitloom.functions import geodesy
from orbitloom.functions.names import profile_of, station_of
from orbitloom.functions.solutions import is_fix, is_precise
from orbitloom.functions.sql import all_finite
from orbitloom.functions.times import epoch_seconds_to_date
from orbitloom.operators.quantiles import median, summarise
from orbitloom.operators.skew import lookup_join

DIRECTIONS = ("north", "east", "up")

# Sort key for deduplicating fixes with the same timestamp: the minimum is the most reliable.
BEST_FIX = "struct(sdu_m, latitude, longitude, height)"

_COORDINATES = ("latitude", "longitude", "height")


def with_position_labels(positions: DataFrame) -> DataFrame:
    """Add `station` and `profile` columns parsed from `name`, and a `day` column derived from `timestamp`."""
    labels = {
        "station": station_of("name"),
        "profile": profile_of("name"),
        "day": epoch_seconds_to_date("timestamp"),
    }
    return positions.withColumns(labels)


def get_valid_fixes(positions: DataFrame) -> DataFrame:
    """Return valid fixes labelled with their station, profile and day."""
    return with_position_labels(positions.filter(is_fix()))


def get_surveyed_stations(stations: DataFrame) -> DataFrame:
    """Return stations with a finite latitude, longitude and height."""
    return stations.filter(all_finite(*_COORDINATES))


def offsets(positions: DataFrame, stations: DataFrame) -> DataFrame:
    """Join fixes to surveyed stations and add the `north`, `east`, `up` and `horizontal` offsets."""
    surveyed = get_surveyed_stations(stations).withColumnsRenamed(
        {name: f"station_{name}" for name in _COORDINATES}
    )
    offset_columns = {
        "north": geodesy.north_m("latitude", "station_latitude"),
        "east": geodesy.east_m("longitude", "station_longitude", "station_latitude"),
        "up": expr("height - station_height"),
    }
    offsets_df = lookup_join(
        get_valid_fixes(positions), surveyed, ["station"]
    ).withColumns(offset_columns)
    return offsets_df.withColumn(
        "horizontal", expr("sqrt(north * north + east * east)")
    )


def compute_daily_offsets(positions: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the exact median `north`, `east` and `up` offsets of precise fixes per station and day."""
    precise_df = positions.filter(is_precise())
    group_keys = ["station", "day"]
    medians = {direction: median(direction) for direction in DIRECTIONS}
    return summarise(
        offsets(precise_df, stations).select(*group_keys, *DIRECTIONS),
        group_keys,
        medians,
        superset=with_position_labels(precise_df),
    )
