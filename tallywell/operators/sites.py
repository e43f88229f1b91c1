"""Site selection: score and rank candidate locations for each venue category."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.geo import (
    Point,
    distance_to_point_km,
    grid_cell,
    is_valid_location,
)
from tallywell.functions.numeric import (
    as_double,
    round_for_comparison,
    finite_or_null,
    safe_divide,
    total,
)
from tallywell.operators.joins import join_dimension
from tallywell.operators.ordering import with_row_numbers
from tallywell.operators.reshape import to_aliased_columns, explode_structs, make_struct
from tallywell.workspace import materialize

# Smoothing prior: each factor is shrunk toward 1 as if this many average venues were added, so that
# a single venue cannot make a site look exceptional.
PRIOR_VENUES = 5

# Side length of a district, in grid cells.
DISTRICT_CELLS = 10

_CELL_KEYS = ["cell_lat", "cell_lon"]
_CELL_STAT_COLUMNS = ["venues", "rated", "rating_sum", "priced", "log_bill_sum"]


def _aggregate_cells(venues: DataFrame, cells_per_degree: int) -> DataFrame:
    rating = finite_or_null("rating")
    log_bill = F.log(F.when(F.col("avg_bill") > 0, as_double("avg_bill")))
    return (
        venues.filter(is_valid_location("lat", "lon") & F.col("category").isNotNull())
        .groupBy(
            grid_cell("lat", cells_per_degree).alias("cell_lat"),
            grid_cell("lon", cells_per_degree).alias("cell_lon"),
            "category",
        )
        .agg(
            F.count("*").alias("venues"),
            F.count(rating).alias("rated"),
            total(rating).alias("rating_sum"),
            F.count(log_bill).alias("priced"),
            total(log_bill).alias("log_bill_sum"),
        )
    )


def _city_baselines(cells: DataFrame) -> DataFrame:
    """Compute each category's citywide share of venues, mean rating and mean log bill."""
    categories = cells.groupBy("category").agg(
        *(F.sum(name).alias(name) for name in _CELL_STAT_COLUMNS)
    )
    return categories.select(
        "category",
        safe_divide("venues", cells.agg(F.sum("venues")).scalar()).alias("city_share"),
        safe_divide("rating_sum", "rated").alias("city_rating"),
        safe_divide("log_bill_sum", "priced").alias("city_log_bill"),
    )


def _build_candidate_sites(cells: DataFrame) -> DataFrame:
    """Return one row per occupied cell and category, with citywide baselines and neighbourhood totals."""
    offsets = explode_structs(
        make_struct(north=north, east=east)
        for north, east in product((-1, 0, 1), repeat=2)
    )
    neighbours = cells.select("*", offsets).withColumns(
        {"cell_lat": F.expr("cell_lat + north"), "cell_lon": F.expr("cell_lon + east")}
    )
    competitors = neighbours.groupBy(*_CELL_KEYS, "category").agg(
        *(F.sum(name).alias(name) for name in _CELL_STAT_COLUMNS)
    )
    sites = neighbours.groupBy(*_CELL_KEYS).agg(
        F.bool_or(F.expr("north = 0 AND east = 0")).alias("is_occupied"),
        F.sum("venues").alias("venues_nearby"),
    )
    district_keys = {
        f"district_{name}": F.floor(F.col(name) / DISTRICT_CELLS) for name in _CELL_KEYS
    }
    district_categories = cells.select(
        *to_aliased_columns(district_keys), "category", F.lit(True).alias("in_district")
    )
    categories = materialize(with_row_numbers(_city_baselines(cells), [], ["category"]))
    category_index = F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(categories.count() - 1))
    )
    candidates = (
        sites.filter("is_occupied")
        .withColumns(district_keys)
        .withColumn("_number", category_index)
    )
    return (
        join_dimension(candidates, categories, ["_number"], skew_like=categories)
        .join(district_categories.distinct(), [*district_keys, "category"], "left")
        .join(competitors, [*_CELL_KEYS, "category"], "left")
        .fillna({**dict.fromkeys(_CELL_STAT_COLUMNS, 0), "in_district": False})
    )


def _smoothed_mean(value_sum: str, count: str, city_mean: str) -> Column:
    return (F.col(value_sum) + PRIOR_VENUES * F.col(city_mean)) / (
        F.col(count) + PRIOR_VENUES
    )


def score_sites(
    venues: DataFrame, centre: Point, cells_per_degree: int = 100
) -> DataFrame:
    """Score each grid cell that contains a venue, for every category in the city.

    A cell is evaluated together with its eight neighbours, using their venue count as a proxy for
    demand. The ``score`` is the product of three factors, each equal to 1 for an average site:

    * ``room``: the competitor count expected for this demand at citywide rates, over the actual count;
    * ``quality_gap``: the category's citywide rating over the local competitors' rating;
    * ``price_level``: the local competitors' geometric mean bill over the category's citywide one.

    ``in_district`` indicates whether the category already exists in the cell's district.
    """
    cells = materialize(_aggregate_cells(venues, cells_per_degree))
    candidates = _build_candidate_sites(cells).withColumns(
        {
            "lat": (F.col("cell_lat") + 0.5) / cells_per_degree,
            "lon": (F.col("cell_lon") + 0.5) / cells_per_degree,
            "competitors": F.col("venues"),
            "competitor_rating": _smoothed_mean("rating_sum", "rated", "city_rating"),
            "typical_bill": F.exp(
                _smoothed_mean("log_bill_sum", "priced", "city_log_bill")
            ),
        }
    )
    expected_competitors = F.col("venues_nearby") * F.col("city_share")
    factors = {
        "room": (expected_competitors + PRIOR_VENUES)
        / (F.col("competitors") + PRIOR_VENUES),
        "quality_gap": F.coalesce(
            safe_divide("city_rating", "competitor_rating"), F.lit(1.0)
        ),
        "price_level": F.coalesce(
            safe_divide("typical_bill", F.exp("city_log_bill")), F.lit(1.0)
        ),
    }
    return candidates.select(
        "category",
        *_CELL_KEYS,
        "lat",
        "lon",
        distance_to_point_km("lat", "lon", centre).alias("centre_km"),
        "venues_nearby",
        "competitors",
        "in_district",
        "competitor_rating",
        "typical_bill",
        *to_aliased_columns(factors),
    ).withColumn("score", F.expr("room * quality_gap * price_level"))


def select_top_sites(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` sites per category from ``score_sites``, with their overall rank as ``place``."""
    sort_order = [round_for_comparison("score").desc(), "category", *_CELL_KEYS]
    category_rank = F.row_number().over(
        Window.partitionBy("category").orderBy(*sort_order)
    )
    ranked = scores.select(category_rank.alias("category_place"), "*")
    top_sites = ranked.filter(F.col("category_place") <= k)
    return top_sites.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )
