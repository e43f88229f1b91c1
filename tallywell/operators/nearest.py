"""Exact geospatial k-nearest-neighbour search for competitors, using an expanding search radius.

Each place gets an initial radius from its neighbours on a Z-order curve, so the radius is small in
dense areas and large in sparse ones. The place is then joined to the few grid cells within that
radius, at a matching grid level. Only places with too few matches are retried with a larger radius.

Cells are 3D Cartesian cubes, so the poles and the date line need no special handling. Dense cells
are split across tasks, and a chain that dominates a cell is not compared with itself (``tiles``).
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.geo import EARTH_RADIUS_KM, haversine_km, to_cartesian, z_order
from tallywell.operators.tiles import join_across_groups
from tallywell.workspace import materialize, collect_single_row

# Round distances to the millimetre for ranking, so floating-point error does not break ties.
RANKED_DECIMALS = 6

_FARTHEST_KM = math.ceil(math.pi * EARTH_RADIUS_KM)
_LEAST_RADIUS_KM = 0.001
_MARGIN_KM = 1e-5

# Growth factors for the cell width per grid level and for the search radius per iteration.
_CELL_GROWTH = 4
_RING_GROWTH = 8


def _distance_km(point: Column, other: Column) -> Column:
    return haversine_km(point["lat"], point["lon"], other["lat"], other["lon"])


def _with_initial_radius(places: DataFrame, k: int) -> DataFrame:
    """Add a ``radius`` covering k competitors among the Z-order neighbours, or else an estimate."""
    sort_cols = ["kind", "curve", "id"]
    half_window = 2 * k + 2
    partitioned = places.withColumn("curve", z_order("lat", "lon")).repartitionByRange(
        *sort_cols
    )
    window = (
        Window.partitionBy("range", "kind")
        .orderBy(*sort_cols)
        .rowsBetween(-half_window, half_window)
    )
    point = F.struct("lat", "lon", "group")
    with_neighbours = partitioned.withColumn(
        "range", F.spark_partition_id()
    ).withColumn("seen", F.collect_list(point).over(window))

    def sorted_distances(neighbours: Column) -> Column:
        return F.sort_array(
            F.transform(neighbours, lambda other: _distance_km(point, other))
        )

    kth_distance = F.get(
        sorted_distances(F.filter("seen", lambda p: p["group"] != F.col("group"))),
        k - 1,
    )
    estimate = F.when(
        F.size("seen") > half_window, F.array_max(sorted_distances(F.col("seen"))) * 2
    )
    radius = F.coalesce(kth_distance + _MARGIN_KM, estimate, F.lit(_FARTHEST_KM))
    return with_neighbours.select(
        *places.columns, F.greatest(radius, F.lit(_LEAST_RADIUS_KM)).alias("radius")
    )


def _prune_candidates(places: DataFrame, k: int) -> DataFrame:
    """Keep only places that can be a k-nearest neighbour: at most 2k per kind and position.

    Ties go to the lowest ids, and a query skips at most k of them for being in its own group.
    """
    position_keys = ["kind", "lat", "lon"]
    for keys, limit in (([*position_keys, "group"], k), (position_keys, 2 * k)):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("id"))
        places = (
            places.withColumn("turn", row_number)
            .filter(F.col("turn") <= limit)
            .drop("turn")
        )
    return places


def _grid_level() -> Column:
    """Return the lowest grid level whose cells are at least as wide as the search diameter."""
    return F.ceil(F.log(float(_CELL_GROWTH), 2 * (F.col("radius") + _MARGIN_KM))).cast(
        "int"
    )


def _explode_grid_cells(places: DataFrame, level: Column, radius: Column) -> DataFrame:
    """Explode each place into one row per ``level`` cell within ``radius``, hashed as ``key``."""
    cells = places.withColumns(to_cartesian("lat", "lon")).withColumn("level", level)
    width = F.pow(F.lit(_CELL_GROWTH), "level")
    cell_cols = [f"cell_{axis}" for axis in "xyz"]
    for axis, cell_col in zip("xyz", cell_cols):
        bounds = (F.floor((F.col(axis) + sign * radius) / width) for sign in (-1, 1))
        cells = cells.withColumn(cell_col, F.explode(F.sequence(*bounds)))
    return cells.select(
        *places.columns, *"xyz", F.xxhash64("kind", "level", *cell_cols).alias("key")
    )


def _find_nearest_within_radius(
    queries: DataFrame, candidates: DataFrame, levels: list, k: int
) -> DataFrame:
    query_cells = _explode_grid_cells(
        queries, _grid_level(), F.col("radius") + _MARGIN_KM
    )
    candidate_cells = _explode_grid_cells(
        candidates, F.explode(F.lit(levels)), F.lit(0)
    )
    # Prefilter on chord distance, which never exceeds the great-circle distance and is far cheaper.
    deltas = [F.col("left")[axis] - F.col("right")[axis] for axis in "xyz"]
    in_radius = (
        F.sqrt(sum(delta * delta for delta in deltas))
        <= F.col("left.radius") + _MARGIN_KM
    )
    is_same_kind = F.col("left.kind").eqNullSafe(F.col("right.kind"))
    matches = (
        join_across_groups(query_cells, candidate_cells)
        .filter(in_radius & is_same_kind)
        .select(
            "left.id",
            "left.radius",
            F.col("right.id").alias("rival"),
            _distance_km(F.col("left"), F.col("right")).alias("distance_km"),
        )
    )
    rounded_km = F.round("distance_km", RANKED_DECIMALS)
    rank = F.row_number().over(Window.partitionBy("id").orderBy(rounded_km, "rival"))
    nearest = matches.withColumn("place", rank).filter(F.col("place") <= k)
    return nearest.filter(rounded_km <= F.col("radius")).select(
        "id", "place", "rival", "distance_km"
    )


def find_nearest_competitors(places: DataFrame, k: int) -> DataFrame:
    """Find the k nearest competitors of each ``id``, with no distance limit.

    ``places`` has a unique ``id``, ``lat``, ``lon``, ``kind`` and a non-null ``group``. Competitors
    have the same kind (null-safe) and a different group. The result has ``id``, ``place`` (rank),
    ``rival`` (competitor id) and ``distance_km``. Ties go to the lower id. If a place has fewer
    than k competitors, all of them are returned.
    """
    places = materialize(places.select("id", "lat", "lon", "kind", "group"))
    candidates = materialize(_prune_candidates(places, k))
    pending = materialize(_with_initial_radius(places, k))
    result = None
    (levels,) = collect_single_row(pending.agg(F.collect_set(_grid_level())))
    while True:
        matches = materialize(
            _find_nearest_within_radius(pending, candidates, levels or [0], k)
        )
        expandable = pending.filter(F.col("radius") < _FARTHEST_KM)
        incomplete = expandable.join(
            matches.filter(F.col("place") == k), "id", "left_anti"
        )
        pending = materialize(
            incomplete.withColumn("radius", F.col("radius") * _RING_GROWTH)
        )
        (levels,) = collect_single_row(pending.agg(F.collect_set(_grid_level())))
        resolved = matches.join(pending, "id", "left_anti") if levels else matches
        result = resolved if result is None else result.union(resolved)
        if not levels:
            return result
