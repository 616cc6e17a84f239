"""Merge overlapping or redelivered observation files into deduplicated ranges for each station."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from orbitloom.functions.names import station_of
from orbitloom.functions.sql import all_finite
from orbitloom.operators import measurements, registration


def splice_observations(payloads: DataFrame) -> DataFrame:
    """Return the first delivered `range_m` per station, second and satellite from `registration.combine_payloads`.

    `copies` counts all ranges for the key, and `conflict` flags whether they differ. Files are decoded in the
    tasks that read them, and ranges are partially aggregated before their only shuffle.
    """
    obs_files = registration.validate_payloads(payloads).filter("type = 'obs'")
    decoded_files = obs_files.withColumns(
        {"station": station_of("name"), "content": col("data").cast("string")}
    )
    records = measurements.observation_records(
        decoded_files, "station", "arrived_at", "origin", "delivery_id"
    )
    # A trailing CR on the record line does not count as part of a satellite ID.
    is_truncated = r"len(satellite) < 3 OR endswith(satellite, '\r')"
    return (
        measurements.ranges(records)
        .filter(f"{all_finite('range_m')} AND NOT ({is_truncated})")
        .groupBy("station", "timestamp", "satellite")
        .agg(
            expr(
                "min_by(range_m, struct(arrived_at, origin, delivery_id, line_no, slot)) AS range_m"
            ),
            expr("count(*) AS copies"),
            expr("min(range_m) != max(range_m) AS conflict"),
        )
    )
