"""Test nearest-competitor search against brute-force pairwise distances."""

import random
from math import asin, cos, radians, sin, sqrt
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallywell.operators import nearest, tiles
from tallywell.operators.nearest import find_nearest_competitors
from tests.support.definitions import assert_rows_equal

PLACE_SCHEMA = "id long, lat double, lon double, kind string, group string"


def haversine(lat: float, lon: float, other_lat: float, other_lon: float) -> float:
    lat_term = sin(radians(lat - other_lat) / 2)
    lon_term = sin(radians(lon - other_lon) / 2)
    half_chord_squared = (
        lat_term**2 + cos(radians(lat)) * cos(radians(other_lat)) * lon_term**2
    )
    return 2 * 6371.0088 * asin(sqrt(min(half_chord_squared, 1)))


def brute_force_nearest(places: list[tuple], k: int) -> list[tuple]:
    rows = []
    for place_id, lat, lon, kind, group in places:
        competitors = [
            (other_id, haversine(lat, lon, *position))
            for other_id, *position, other_kind, other_group in places
            if other_kind == kind and other_group != group
        ]
        competitors.sort(
            key=lambda competitor: (round(competitor[1], 6), competitor[0])
        )
        rows += [
            (place_id, rank, *competitor)
            for rank, competitor in enumerate(competitors[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("k", [1, 4])
def test_matches_brute_force_for_dense_areas_poles_antimeridian_chains_and_ties(
    table, k
):
    rng = random.Random(k)

    def sample_position() -> tuple[float, float]:
        return rng.uniform(-90, 90), rng.uniform(-180, 180)

    positions = [
        *((rng.gauss(55, 0.01), rng.gauss(37, 0.01)) for _ in range(200)),
        *(
            (round(rng.uniform(0, 0.05), 2), round(rng.uniform(0, 0.05), 2))
            for _ in range(80)
        ),
        *((rng.uniform(89.9, 90), rng.uniform(-180, 180)) for _ in range(30)),
        *(
            (10 + rng.random() / 99, rng.choice([-180, 180, 179.999, -179.99]))
            for _ in range(30)
        ),
        *(sample_position() for _ in range(30)),
        *[(55.0, 37.0)] * 100,
    ]
    rows = [
        (*position, rng.choice(["café", None]), rng.choice("aaaabcdef"))
        for position in positions
    ]
    rows += [
        (rng.gauss(-30, 1), rng.gauss(20, 1), "far rivals", "chain") for _ in range(60)
    ]
    rows += [(30.0, -160.0, "far rivals", "other"), (0.0, 1.0, "alone", "a")]
    places = [(n, *row) for n, row in enumerate(rng.sample(rows, len(rows)))]
    with patch.object(tiles, "ROWS_PER_TILE", 40):
        result = find_nearest_competitors(table(PLACE_SCHEMA, places), k)
    assert_rows_equal(result.collect(), brute_force_nearest(places, k))


def test_colocated_places_avoid_pairwise_comparison(spark):
    columns = {
        "lat": F.lit(1.0),
        "lon": F.lit(2.0),
        "kind": F.lit("bar"),
        "group": F.col("id"),
    }
    with patch.object(
        nearest, "join_across_groups", wraps=tiles.join_across_groups
    ) as join_spy:
        result = find_nearest_competitors(spark.range(1500).withColumns(columns), 2)
    assert dict(result.groupBy("rival").count().collect()) == {0: 1499, 1: 1499, 2: 2}
    assert [call.args[1].count() for call in join_spy.call_args_list] == [4]
