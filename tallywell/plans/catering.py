"""Analyses of a city's catering market, based on a manually maintained venue directory."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.functions.geo import Point, is_valid_location
from tallywell.functions.numeric import finite_or_null, mean
from tallywell.functions.text import has_words, normalized, trigram_set, word_set
from tallywell.operators import cleaning, sites, spelling, summaries
from tallywell.operators.charts import geo_grid
from tallywell.operators.derivations import add_distance_to_centre, normalize_text
from tallywell.operators.joins import null_safe_join, salted_join
from tallywell.operators.nearest import find_nearest_competitors
from tallywell.operators.pricing import price_by_distance
from tallywell.operators.similarity import cluster_similar_records
from tallywell.sources.catalog import read_table
from tallywell.sources.csv_files import export_csv, scan_csv
from tallywell.sources.results import literal_path, publish, publish_all
from tallywell.workspace import new_run_folder

CITY_CENTRE = Point(lat=55.75, lon=37.62)

# Maps address abbreviations to their full forms.
ADDRESS_ALIASES = {"ул": "улица"}

EXPORTED_COLUMNS = (
    "venue_id",
    "name",
    "address",
    "lat",
    "lon",
    "avg_bill",
    "is_chain",
    "about",
)


def _deduplicate_venues(venues: DataFrame, typos_in: str | None = None) -> DataFrame:
    aliases = {"address": ADDRESS_ALIASES}
    return cleaning.dedup_fuzzy(
        venues, ["name", "address"], "venue_id", aliases, typos_in
    )


def _top_chains(venues: DataFrame, k: int) -> DataFrame:
    chain_venues = venues.filter(F.col("is_chain") & has_words("name"))
    measures = {"venues": F.count("*"), "mean_rating": mean("rating")}
    return summaries.top_k(chain_venues, {"chain": normalized("name")}, measures, k)


def _top_streets(venues: DataFrame, k: int) -> DataFrame:
    streets = summaries.top_streets(venues, "address", ADDRESS_ALIASES, k=k)
    return streets.withColumnRenamed("count", "venues")


def _bill_by_distance(venues: DataFrame) -> DataFrame:
    priced_venues = add_distance_to_centre(
        venues.filter(F.col("avg_bill") > 0), CITY_CENTRE
    )
    return price_by_distance(
        priced_venues, "centre_km", "avg_bill", ["category"]
    ).select(
        "category",
        F.col("ring_km").cast("int"),
        F.col("n").alias("venues"),
        "mean_km",
        F.col("mean_price").alias("mean_bill"),
        F.col("price_ratio").alias("bill_ratio"),
    )


def _category_report(venues: DataFrame) -> DataFrame:
    venue_counts = summaries.category_counts(venues, "category", "venues")
    chain_shares = summaries.flag_ratio(venues, "is_chain", ["category"]).toDF(
        "category", "chain_venues", "independent_venues", "chain_share"
    )
    ratings = summaries.rating_by_category(venues, "rating", "category")
    return null_safe_join(
        null_safe_join(venue_counts, chain_shares, ["category"]), ratings, ["category"]
    )


def venue_type_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the manually entered seat count, opening date and delivery flag to typed columns."""
    column_types = {"seats": "int", "opened_on": "date", "delivery": "boolean"}
    typed_venues = cleaning.coerce_types(
        read_table(spark, data_dir, "venues"), column_types
    )
    return typed_venues.select("venue_id", *column_types, "bad_values")


def venue_text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each venue's name and address for comparison."""
    venues = normalize_text(read_table(spark, data_dir, "venues"), ["name", "address"])
    return venues.select("venue_id", "name_norm", "address_norm")


def venue_dedup_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate venues by normalised name and address, keeping the first record of each."""
    raw_venues = read_table(spark, data_dir, "venues").select(
        "venue_id", "name", "address"
    )
    return _deduplicate_venues(raw_venues).drop("address")


def venue_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each venue name to its most frequent spelling within an edit distance of 1."""
    aliases = spelling.find_spelling_variants(
        read_table(spark, data_dir, "venues"), "name"
    )
    return aliases.withColumnsRenamed(
        {"uses": "venues", "canonical_uses": "canonical_venues"}
    )


def venue_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster venue name variants transitively, using the most frequent spelling as canonical."""
    clusters = spelling.cluster_spellings(read_table(spark, data_dir, "venues"), "name")
    return clusters.withColumnRenamed("cluster_uses", "cluster_venues")


def venue_dedup_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate like ``venue_dedup_implicit``, also allowing name typos at the same address.

    Two names match if their edit distance is 1 and both occur at that address.
    """
    raw_venues = read_table(spark, data_dir, "venues").select(
        "venue_id", "name", "address"
    )
    return _deduplicate_venues(raw_venues, typos_in="name").drop("address")


def venue_similarity_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    name_similarity: Fraction = Fraction(1, 2),
    address_similarity: Fraction = Fraction(3, 4),
) -> DataFrame:
    """Cluster duplicate venues, tolerating reordered or missing words in names and addresses.

    Two venues match if both their address word sets and their name trigram sets meet the similarity
    thresholds. Every matching pair is found, and clusters are the connected components of matches.
    """
    token_sets = read_table(spark, data_dir, "venues").select(
        "venue_id",
        word_set(normalized("address", ADDRESS_ALIASES)).alias("address"),
        trigram_set(normalized("name")).alias("name"),
    )
    thresholds = {"address": address_similarity, "name": name_similarity}
    return cluster_similar_records(token_sets, "venue_id", thresholds)


def top_chains(spark: SparkSession, data_dir: str, *, k: int = 15) -> DataFrame:
    """Return the top ``k`` chains by venue count, with their mean ratings."""
    return _top_chains(read_table(spark, data_dir, "venues"), k)


def top_streets(spark: SparkSession, data_dir: str, *, k: int = 15) -> DataFrame:
    """Return the top ``k`` streets by venue count."""
    return _top_streets(read_table(spark, data_dir, "venues"), k)


def venue_bill_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean bill per category and 1 km distance band from the city centre."""
    return _bill_by_distance(read_table(spark, data_dir, "venues"))


def venue_map_grid(
    spark: SparkSession, data_dir: str, *, cells_per_degree: int = 100
) -> DataFrame:
    """Aggregate venue count, mean rating and mean bill per grid cell for plotting on a map."""
    mean_columns = {"mean_rating": "rating", "mean_bill": "avg_bill"}
    cells = geo_grid(
        read_table(spark, data_dir, "venues"), mean_columns, cells_per_degree
    )
    return cells.withColumnRenamed("count", "venues")


def venue_nearest_competitors(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Find each venue's ``k`` nearest same-category competitors, with distance, rating and bill.

    Venues with the same name, such as a chain's outlets, are not competitors. Venues without valid
    coordinates are excluded.
    """
    venues = read_table(spark, data_dir, "venues").filter(
        is_valid_location("lat", "lon")
    )
    # Normalised names never contain "#", so each unnamed venue gets a unique brand key.
    brand = F.coalesce(
        F.nullif(normalized("name"), F.lit("")), F.concat(F.lit("#"), "id")
    )
    locations = venues.withColumnsRenamed({"venue_id": "id", "category": "kind"})
    nearest = find_nearest_competitors(locations.withColumn("group", brand), k)
    competitor_details = venues.select(
        F.col("venue_id").alias("rival"), "rating", "avg_bill"
    )
    return salted_join(nearest, competitor_details, ["rival"]).select(
        F.col("id").alias("venue_id"),
        "place",
        F.col("rival").alias("competitor_id"),
        "distance_km",
        finite_or_null("rating").alias("competitor_rating"),
        F.col("avg_bill").alias("competitor_bill"),
    )


def new_venue_site_ranking(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` new venue sites per category: busy, underserved and high-spend areas."""
    raw_venues = read_table(spark, data_dir, "venues").select(
        "venue_id", "name", "address", "category", "lat", "lon", "rating", "avg_bill"
    )
    return sites.select_top_sites(
        sites.score_sites(_deduplicate_venues(raw_venues), CITY_CENTRE), k
    )


def venue_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the venues, including free text, to ``venues_csv`` and read the CSV back."""
    output_dir = output_dir or new_run_folder(spark, "venue_csv_round_trip")
    venues = read_table(spark, data_dir, "venues").select(*EXPORTED_COLUMNS)
    export_path = export_csv(venues, f"{output_dir}/venues_csv")
    return scan_csv(spark, literal_path(export_path), venues.schema)


def catering_market_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, k: int = 15
) -> DataFrame:
    """Deduplicate the venues and summarise each category by venue count, chain share and rating.

    Writes the deduplicated ``venues``, ``top_chains``, ``top_streets``, ``bill_by_distance`` and
    ``categories``, and returns ``categories``. The large free-text ``about`` column is pruned from
    the scan and remains only in the source table.
    """
    output_dir = output_dir or new_run_folder(spark, "catering_market_study")
    raw_venues = read_table(spark, data_dir, "venues").drop("about")
    venues = publish(_deduplicate_venues(raw_venues), f"{output_dir}/venues")
    reports = {
        "top_chains": _top_chains(venues, k),
        "top_streets": _top_streets(venues, k),
        "bill_by_distance": _bill_by_distance(venues),
        "categories": lambda: _category_report(venues),
    }
    return publish_all(spark, reports, output_dir)["categories"]
