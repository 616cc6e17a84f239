"""Test station proximity search and subnetworks against brute-force results on spatial grid edge cases."""

from random import Random

import pytest

from orbitloom.analytics.baselines import (
    find_nearest_reference_station,
    find_station_subnetworks,
)
from orbitloom.operators.components import with_components
from orbitloom.operators.proximity import find_nearby_stations
from orbitloom.queries.positions_sql import (
    NEAREST_REFERENCE_STATION,
    STATION_SUBNETWORKS,
)
from orbitloom.sources.datasets import read_table, read_tables
from tests.samples import MIDNIGHT, position
from tests.support import assert_matches_sql, create_df, table_to_rows, write_dataset


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write synthetic stations near both poles, across the antimeridian, in a dense cluster and at identical coordinates."""
    rng = Random(3)
    region_samplers = [
        lambda: (90 - rng.uniform(0, 0.6), rng.uniform(-180, 180)),
        lambda: (-90 + rng.uniform(0, 0.15), rng.uniform(-180, 180)),
        lambda: (rng.uniform(-0.5, 0.5), (rng.uniform(-0.6, 0.6) + 360) % 360 - 180),
        lambda: (rng.gauss(45, 0.02), rng.gauss(rng.choice([7, 7.25]), 0.02)),
        lambda: (45.01, 7.01),
    ]
    stations = [
        (f"{station_id:04}", None, None, *rng.choice(region_samplers)(), 0.0)
        for station_id in range(300)
    ]
    colocated_positions = [
        position(f"{row[0]}_P", MIDNIGHT, latitude=row[3], longitude=row[4])
        for row in stations[:80]
    ]
    coordinates = (rng.choice(region_samplers)() for _ in range(80))
    random_positions = [
        position(f"{260 + n:04}_P", MIDNIGHT, latitude=lat, longitude=lon)
        for n, (lat, lon) in enumerate(coordinates)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("crowded"),
        stations=stations,
        stored_positions=colocated_positions + random_positions,
    )


@pytest.mark.parametrize("max_sites", [1000, 6])
def test_nearest_station_matches_reference_sql(spark, crowded, max_sites):
    nearest_df = find_nearest_reference_station(
        *read_tables(spark, crowded, "stored_positions", "stations"), 20_000, max_sites
    )
    assert_matches_sql(nearest_df, NEAREST_REFERENCE_STATION, crowded)


@pytest.mark.parametrize("max_sites", [1000, 6])
def test_subnetworks_match_reference_sql(spark, crowded, max_sites):
    subnetworks_df = find_station_subnetworks(
        read_table(spark, crowded, "stations"), 20_000, max_sites
    )
    assert_matches_sql(subnetworks_df, STATION_SUBNETWORKS, crowded)


def test_dense_cluster_is_counted_without_materializing_all_pairs(spark):
    num_stations = 3_000
    stations_df = spark.range(num_stations).selectExpr(
        "string(id) AS station",
        "45 + (id % 60) / 1000 AS latitude",
        "7 + (id DIV 60) / 1000 AS longitude",
    )
    nearby_df = find_nearby_stations(
        stations_df, ["station"], stations_df, 20_000, max_sites=16
    )
    num_rows, num_pairs = nearby_df.selectExpr("count(*)", "sum(stations)").first()
    assert num_pairs == num_stations * num_stations
    assert num_rows < 10 * num_stations


def test_connected_components_of_long_chains_with_random_node_ids(strained):
    nodes = Random(4).sample(range(-500, 500), 200)
    chains = [nodes[:120], nodes[120:199], nodes[199:]]
    edges = [(chain[i - 1], chain[i]) for chain in chains for i in range(1, len(chain))]
    nodes_df = create_df(strained, [(node,) for node in nodes], "node BIGINT")
    component_by_node = dict(
        table_to_rows(
            with_components(
                nodes_df,
                "node",
                create_df(strained, edges, "source BIGINT, target BIGINT"),
            )
        )
    )
    assert [len({component_by_node[node] for node in chain}) for chain in chains] == [
        1,
        1,
        1,
    ]
    assert len(set(component_by_node.values())) == 3
