"""DuckDB reference queries for the ``catering`` plans with their default arguments."""

from tallywell.plans.shared_sql import finite_or_null, normalize_text, ratio


def _expand_abbreviations_sql(address: str) -> str:
    words = f"string_split({normalize_text(address)}, ' ')"
    return f"array_to_string(list_transform({words}, lambda w: if(w = 'ул', 'улица', w)), ' ')"


def _centre_km_sql(lat: str, lon: str) -> str:
    haversine = f"""
    sin(radians({lat} - 55.75) / 2) ** 2
    + cos(radians({lat})) * cos(radians(55.75)) * sin(radians({lon} - 37.62) / 2) ** 2
    """
    return f"2 * 6371.0088 * asin(sqrt(least({haversine}, 1)))"


_VENUES = f"""
SELECT * REPLACE ({finite_or_null("rating")} AS rating),
       {normalize_text("name")} AS name_norm, {_expand_abbreviations_sql("address")} AS address_norm
FROM venues
"""

_DISTINCT_VENUES = f"""
SELECT *, count(*) OVER duplicates AS copies
FROM ({_VENUES})
WINDOW duplicates AS (
    PARTITION BY name_norm, address_norm, if(name_norm <> '' AND address_norm <> '', NULL, venue_id)
)
QUALIFY venue_id = min(venue_id) OVER duplicates
"""

_IS_LOCATED = "abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)"

# Normalized names and their pairs within edit distance 1. Two names match if they are equal after
# deleting the same position from both (substitution) or any position from one (insertion/deletion).
_NEIGHBOUR_CTES = f"""
names AS (SELECT name_norm AS label, count(*) AS n FROM ({_VENUES}) WHERE label <> '' GROUP BY ALL),
deletions AS (
    SELECT label, i, left(label, i - 1) || substr(label, i + 1) AS rest
    FROM (SELECT label, unnest(range(1, length(label) + 1)) AS i FROM names)
),
shortenings AS (SELECT label, rest FROM deletions WHERE rest IN (SELECT label FROM names)),
neighbours AS (
    SELECT a.label, b.label AS other FROM deletions a JOIN deletions b USING (i, rest)
    UNION SELECT label, rest FROM shortenings
    UNION SELECT rest, label FROM shortenings
)
"""

VENUE_TYPE_COERCION = r"""
WITH texts AS (
    SELECT venue_id, trim(seats, ' ') AS count_text, trim(opened_on, ' ') AS date_text,
           lower(trim(delivery, ' ')) AS flag_text
    FROM venues
),
typed AS (
    SELECT *,
           if(regexp_full_match(count_text, '-?[0-9]+'), try_cast(count_text AS INT), NULL)
               AS seats,
           CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN try_strptime(date_text, '%Y-%m-%d')
                WHEN regexp_full_match(date_text, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
                    THEN try_strptime(date_text, '%d.%m.%Y')
           END::DATE AS any_date,
           if(year(any_date) >= 1900, any_date, NULL) AS opened_on,
           CASE WHEN flag_text IN ('1', 'true', 'да') THEN true
                WHEN flag_text IN ('0', 'false', 'нет') THEN false
           END AS delivery
    FROM texts
)
SELECT venue_id, seats, opened_on, delivery,
       if(count_text <> '' AND seats IS NULL, 1, 0)
       + if(date_text <> '' AND opened_on IS NULL, 1, 0)
       + if(flag_text <> '' AND delivery IS NULL, 1, 0) AS bad_values
FROM typed
"""

VENUE_TEXT_NORMALIZE = f"""
SELECT venue_id, {normalize_text("name")} AS name_norm, {normalize_text("address")} AS address_norm
FROM venues
"""

VENUE_DEDUP_IMPLICIT = f"""
SELECT venue_id, name, name_norm, address_norm, copies FROM ({_DISTINCT_VENUES})
"""

VENUE_SPELLING_VARIANTS = f"""
WITH {_NEIGHBOUR_CTES}
SELECT a.label, a.n AS venues, b.label AS canonical, b.n AS canonical_venues
FROM names a JOIN neighbours USING (label) JOIN names b ON b.label = other
QUALIFY row_number() OVER (PARTITION BY a.label ORDER BY b.n DESC, b.label) = 1
"""

VENUE_NAME_CLUSTERS = f"""
WITH RECURSIVE {_NEIGHBOUR_CTES},
reachable AS (
    SELECT label, label AS other FROM names
    UNION
    SELECT r.label, n.other FROM reachable r JOIN neighbours n ON n.label = r.other
)
SELECT r.label, first(other ORDER BY n DESC, other) AS cluster_name, count(*) AS cluster_labels,
       sum(n)::BIGINT AS cluster_venues
FROM reachable r JOIN names ON names.label = other
GROUP BY ALL
"""

VENUE_DEDUP_TYPOS = f"""
WITH RECURSIVE {_NEIGHBOUR_CTES},
signs AS (
    SELECT address_norm AS place, name_norm AS label, count(*) AS n
    FROM ({_VENUES})
    WHERE label <> '' AND place <> ''
    GROUP BY ALL
),
reachable AS (
    SELECT place, label, label AS other FROM signs
    UNION
    SELECT r.place, r.label, n.other
    FROM reachable r
    JOIN neighbours n ON n.label = r.other
    JOIN signs s ON s.place = r.place AND s.label = n.other
),
clusters AS (
    SELECT r.place, r.label, first(other ORDER BY n DESC, other) AS cluster_name
    FROM reachable r JOIN signs s ON s.place = r.place AND s.label = other
    GROUP BY ALL
)
SELECT venue_id, name, coalesce(cluster_name, name_norm) AS name_norm, address_norm,
       count(*) OVER duplicates AS copies
FROM ({_VENUES}) LEFT JOIN clusters ON label = name_norm AND place = address_norm
WINDOW duplicates AS (PARTITION BY cluster_name, place, if(label IS NULL, venue_id, NULL))
QUALIFY venue_id = min(venue_id) OVER duplicates
"""

TOP_CHAINS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, name_norm)::INT AS place, name_norm AS chain,
       count(*) AS venues, avg(rating) AS mean_rating
FROM ({_VENUES})
WHERE is_chain AND name_norm <> ''
GROUP BY name_norm
QUALIFY place <= 15
"""

TOP_STREETS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, street)::INT AS place, street, count(*) AS venues
FROM (SELECT {_expand_abbreviations_sql("split_part(address, ',', 2)")} AS street FROM venues)
WHERE street <> ''
GROUP BY street
QUALIFY place <= 15
"""

VENUE_BILL_BY_DISTANCE = f"""
WITH rings AS (
    SELECT category, floor(km)::INT AS ring_km, count(*) AS venues, avg(km) AS mean_km,
           avg(avg_bill) AS mean_bill
    FROM (SELECT *, {_centre_km_sql("lat", "lon")} AS km FROM venues WHERE {_IS_LOCATED})
    WHERE avg_bill > 0
    GROUP BY ALL
)
SELECT r.*, r.mean_bill / inward.mean_bill AS bill_ratio
FROM rings r
LEFT JOIN rings inward
    ON inward.category IS NOT DISTINCT FROM r.category AND inward.ring_km = r.ring_km - 1
"""

VENUE_MAP_GRID = f"""
SELECT floor(lat * 100)::INT AS cell_lat, floor(lon * 100)::INT AS cell_lon, count(*) AS venues,
       avg(lat) AS centroid_lat, avg(lon) AS centroid_lon, avg(rating) AS mean_rating,
       avg(avg_bill) AS mean_bill
FROM ({_VENUES})
WHERE {_IS_LOCATED}
GROUP BY ALL
"""

NEW_VENUE_SITE_RANKING = f"""
WITH places AS (
    SELECT category, floor(lat * 100)::INT AS y, floor(lon * 100)::INT AS x, rating,
           ln(if(avg_bill > 0, avg_bill, NULL)) AS log_bill
    FROM ({_DISTINCT_VENUES})
    WHERE {_IS_LOCATED} AND category IS NOT NULL
),
city AS (
    SELECT category AS kind, count(*) / sum(count(*)) OVER () AS city_share,
           avg(rating) AS city_rating, avg(log_bill) AS city_log_bill
    FROM places
    GROUP BY category
),
nearby AS (
    SELECT *, category = kind AS is_rival,
           (kind, floor(cell_lat / 10), floor(cell_lon / 10))
               IN (SELECT (category, floor(y / 10), floor(x / 10)) FROM places) AS is_proven
    FROM (SELECT DISTINCT y AS cell_lat, x AS cell_lon FROM places)
    JOIN places ON abs(y - cell_lat) <= 1 AND abs(x - cell_lon) <= 1, city
),
sites AS (
    SELECT kind AS category, cell_lat, cell_lon,
           (cell_lat + 0.5::DOUBLE) / 100 AS lat, (cell_lon + 0.5::DOUBLE) / 100 AS lon,
           {_centre_km_sql("lat", "lon")} AS centre_km,
           count(*) AS venues_nearby, count(*) FILTER (is_rival) AS competitors,
           bool_or(is_proven) AS in_district,
           (coalesce(sum(rating) FILTER (is_rival), 0) + 5 * city_rating)
               / (count(rating) FILTER (is_rival) + 5) AS competitor_rating,
           exp((coalesce(sum(log_bill) FILTER (is_rival), 0) + 5 * city_log_bill)
               / (count(log_bill) FILTER (is_rival) + 5)) AS typical_bill,
           (venues_nearby * city_share + 5) / (competitors + 5) AS room,
           coalesce({ratio("city_rating", "competitor_rating")}, 1) AS quality_gap,
           coalesce(typical_bill / exp(city_log_bill), 1) AS price_level,
           room * quality_gap * price_level AS score
    FROM nearby
    GROUP BY kind, cell_lat, cell_lon, city_share, city_rating, city_log_bill
),
shortlist AS (
    SELECT row_number() OVER (
               PARTITION BY category ORDER BY round(score, 9) DESC, cell_lat, cell_lon
           )::INT AS category_place, *
    FROM sites
    QUALIFY category_place <= 10
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, category, cell_lat, cell_lon)::INT
           AS place, *
FROM shortlist
"""

VENUE_CSV_ROUND_TRIP = """
SELECT venue_id, name, address, lat, lon, avg_bill, is_chain, about FROM venues
"""

CATERING_MARKET_STUDY = f"""
WITH kept AS ({_DISTINCT_VENUES})
SELECT category, count(*) AS venues, count(*) / (SELECT count(*) FROM kept) AS share,
       count(*) FILTER (is_chain) AS chain_venues,
       count(*) FILTER (NOT is_chain) AS independent_venues, avg(is_chain::INT) AS chain_share,
       avg(rating) AS mean_rating, quantile_cont(rating, 0.25) AS q1_rating,
       median(rating) AS median_rating, quantile_cont(rating, 0.75) AS q3_rating,
       avg(rating) - (SELECT avg(rating) FROM kept) AS rating_gap
FROM kept
GROUP BY category
"""

VENUE_SIMILARITY_DEDUP = f"""
WITH RECURSIVE sets AS (
    SELECT venue_id, list_distinct(string_split(address_norm, ' ')) AS words,
           list_distinct(flatten(list_transform(string_split(name_norm, ' '), lambda w:
               list_transform(range(length(w)), lambda i: substr(' ' || w || ' ', i + 1, 3))
           ))) AS runs
    FROM ({_VENUES})
    WHERE name_norm <> '' AND address_norm <> ''
), links AS MATERIALIZED (
    SELECT a.venue_id AS one, b.venue_id AS other
    FROM sets a, sets b
    WHERE CASE WHEN list_has_any(a.runs, b.runs) THEN
              7 * len(list_intersect(a.words, b.words)) >= 3 * (len(a.words) + len(b.words))
          AND 3 * len(list_intersect(a.runs, b.runs)) >= len(a.runs) + len(b.runs) END
), reached(venue_id, other) AS (
    SELECT venue_id, venue_id FROM venues
    UNION
    SELECT venue_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT venue_id, min(other) AS kept_id, count(*) OVER (PARTITION BY kept_id) AS copies
FROM reached
GROUP BY venue_id
"""

VENUE_NEAREST_COMPETITORS = f"""
WITH located AS MATERIALIZED (
    FROM ({_VENUES}) WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
), pairs AS (
    SELECT v.venue_id, c.venue_id AS competitor_id,
           2 * 6371.0088 * asin(sqrt(least(1, sin(radians(v.lat - c.lat) / 2) ** 2
               + cos(radians(v.lat)) * cos(radians(c.lat)) * sin(radians(v.lon - c.lon) / 2) ** 2
           ))) AS distance_km,
           c.rating AS competitor_rating, c.avg_bill AS competitor_bill
    FROM located v
    JOIN located c ON c.category IS NOT DISTINCT FROM v.category AND c.venue_id <> v.venue_id
    WHERE (nullif(c.name_norm, '') = v.name_norm) IS NOT TRUE
)
SELECT venue_id,
       row_number() OVER (PARTITION BY venue_id ORDER BY round(distance_km, 6), competitor_id)::INT
           AS place,
       * EXCLUDE (venue_id)
FROM pairs
QUALIFY place <= 5
"""
