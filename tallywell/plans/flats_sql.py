"""DuckDB reference queries for the exact results of the ``flats`` plans with default arguments."""

from tallywell.plans.shared_sql import (
    chi2_p_value,
    correlation,
    finite_or_null,
    normalize_text,
    ratio,
)

_MEASUREMENT_COLUMNS = (
    "total_area",
    "living_area",
    "kitchen_area",
    "ceiling_m",
    "centre_km",
)

# Listings with price cast to double, and NaN and infinite measurements replaced with null.
_LISTINGS = f"""(
SELECT * REPLACE (
    price::DOUBLE AS price, {", ".join(f"{finite_or_null(name)} AS {name}" for name in _MEASUREMENT_COLUMNS)}
)
FROM listings
)"""

_PRICED_LISTINGS = f"(FROM {_LISTINGS} WHERE price > 0)"


def _bin(value: str, low: str, high: str, bins: int) -> str:
    bin_index = f"floor({bins} * ({value} - {low}) / ({high} - {low}))"
    return f"if({high} = {low}, 0, least({bins - 1}, {bin_index}))::INT"


LISTING_MISSING_REPORT = f"""
SELECT column_name, total_rows, null_rows, {ratio("null_rows", "total_rows")} AS null_share
FROM (
    SELECT count(*) AS total_rows,
           count(if(COLUMNS(*) IS NULL OR (typeof(COLUMNS(*)) = 'DOUBLE'
                                           AND COLUMNS(*)::VARCHAR LIKE '%nan'), 1, NULL))
    FROM listings
) UNPIVOT (null_rows FOR column_name IN (COLUMNS(* EXCLUDE total_rows)))
"""

LISTING_FILL_MISSING = f"""
SELECT listing_id, coalesce(l.ceiling_m, usual_ceiling) AS ceiling_m,
       coalesce(l.centre_km, usual_km) AS centre_km, coalesce(l.balconies, 0) AS balconies,
       (l.ceiling_m IS NULL AND usual_ceiling IS NOT NULL)::INT
       + (l.centre_km IS NULL AND usual_km IS NOT NULL)::INT
       + (l.balconies IS NULL)::INT AS filled_values
FROM (
    SELECT *, median(ceiling_m) OVER (PARTITION BY locality) AS usual_ceiling,
           median(centre_km) OVER (PARTITION BY locality) AS usual_km
    FROM {_LISTINGS}
) l
"""

LISTING_DEDUP_EXACT = """
SELECT listing_id, listed_on, locality, price, total_area, count(*) OVER flat AS copies
FROM listings
WINDOW flat AS (PARTITION BY locality, price, total_area, rooms, floor_no, floors_total, centre_km)
QUALIFY row_number() OVER (flat ORDER BY listed_on, listing_id) = 1
"""

# Work in cents so that the quartiles and IQR fences are exact in double precision.
LISTING_PRICE_OUTLIERS = """
SELECT listing_id, rooms, price, (q1 - 1.5 * (q3 - q1)) / 100 AS lower_fence,
       (q3 + 1.5 * (q3 - q1)) / 100 AS upper_fence,
       cents NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_outlier
FROM (
    SELECT *, quantile_cont(cents, 0.25) OVER (PARTITION BY rooms) AS q1,
           quantile_cont(cents, 0.75) OVER (PARTITION BY rooms) AS q3
    FROM (SELECT *, round(price::DOUBLE * 100) AS cents FROM listings)
)
"""

LISTING_CALENDAR_PARTS = """
SELECT listing_id, listed_on, year(listed_on)::INT AS listed_year,
       quarter(listed_on)::INT AS listed_quarter, month(listed_on)::INT AS listed_month,
       date_trunc('week', listed_on)::DATE AS week_start, isodow(listed_on)::INT AS iso_weekday
FROM listings
"""

LISTING_TYPICAL_PARAMETERS = f"""
SELECT rooms, measure, count(x) AS n, avg(x) AS mean, var_samp(x) AS variance,
       stddev_samp(x) AS stddev, min(x) AS minimum, quantile_cont(x, 0.25) AS q1,
       median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM {_LISTINGS}
UNPIVOT INCLUDE NULLS (x FOR measure IN (price, total_area, living_area, kitchen_area, ceiling_m))
GROUP BY ALL
"""

LISTING_CORRELATIONS = f"""
WITH names AS (
    SELECT unnest(['centre_km', 'kitchen_area', 'living_area', 'price', 'rooms', 'total_area'])
        AS name
),
complete AS (
    SELECT listing_id, name, x
    FROM {_LISTINGS}
    UNPIVOT (x FOR name IN (centre_km, kitchen_area, living_area, price, rooms, total_area))
    QUALIFY count(*) OVER (PARTITION BY listing_id) = 6
),
ranked AS (
    SELECT *, avg(position) OVER (PARTITION BY name, x) AS r
    FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY x) AS position FROM complete)
)
SELECT one.name AS column_a, other.name AS column_b, count(a.x) AS n,
       {correlation("a.x", "b.x")} AS pearson, {correlation("a.r", "b.r")} AS spearman
FROM names one
JOIN names other ON one.name < other.name
LEFT JOIN ranked a ON a.name = one.name
LEFT JOIN ranked b ON b.name = other.name AND b.listing_id = a.listing_id
GROUP BY ALL
"""

LISTING_HISTOGRAMS = f"""
WITH observed AS (
    SELECT measure, x
    FROM {_LISTINGS} UNPIVOT (x FOR measure IN (price, total_area, days_on_market))
),
ranges AS (SELECT measure, min(x) AS lo, max(x) AS hi FROM observed GROUP BY ALL)
SELECT measure, bin::INT AS bin, lo + bin * (hi - lo) / 20 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 20 AS bin_high,
       count(*) FILTER ({_bin("x", "lo", "hi", 20)} = bin) AS listings
FROM observed JOIN ranges USING (measure), range(20) bins(bin)
GROUP BY measure, bin, lo, hi
"""

PRICE_AREA_SCATTER_BINS = f"""
WITH points AS (
    SELECT total_area AS x, min(total_area) OVER () AS x_lo, max(total_area) OVER () AS x_hi,
           price AS y, min(price) OVER () AS y_lo, max(price) OVER () AS y_hi
    FROM {_LISTINGS}
    WHERE total_area IS NOT NULL AND price IS NOT NULL
),
cells AS (
    SELECT {_bin("x", "x_lo", "x_hi", 50)} AS area_bin,
           {_bin("y", "y_lo", "y_hi", 50)} AS price_bin,
           x_lo + area_bin * (x_hi - x_lo) / 50 AS area_low,
           y_lo + price_bin * (y_hi - y_lo) / 50 AS price_low
    FROM points
)
SELECT *, count(*) AS listings FROM cells GROUP BY ALL
"""

FLAT_PRICE_FACTORS = f"""
WITH features AS (
    SELECT unnest(['total_area', 'living_area', 'kitchen_area', 'rooms', 'floor_no', 'ceiling_m',
                   'balconies', 'centre_km']) AS feature
),
observed AS (
    SELECT feature, x, price
    FROM {_PRICED_LISTINGS}
    UNPIVOT (x FOR feature IN (total_area, living_area, kitchen_area, rooms, floor_no, ceiling_m,
                               balconies, centre_km))
),
factors AS (
    SELECT feature, count(x) AS n, {correlation("x", "price")} AS correlation
    FROM features LEFT JOIN observed USING (feature)
    GROUP BY ALL
)
SELECT *, if(correlation IS NULL, NULL, rank() OVER strength)::INT AS factor_rank
FROM factors
WINDOW strength AS (ORDER BY round(abs(correlation), 9) DESC NULLS LAST)
"""

PRICE_BY_FEATURE = f"""
SELECT feature, (floor(x / width) * width)::BIGINT AS bin_start, count(*) AS listings,
       avg(price) AS mean_price, median(price) AS median_price
FROM (
    FROM {_PRICED_LISTINGS}
    UNPIVOT INCLUDE NULLS (x FOR feature IN (rooms, floor_no, total_area, kitchen_area))
)
JOIN (VALUES ('rooms', 1), ('floor_no', 1), ('total_area', 10), ('kitchen_area', 2))
    widths(feature, width) USING (feature)
GROUP BY ALL
"""

PRICE_SEASONALITY = f"""
SELECT calendar_part, part_value::INT AS part_value, count(*) AS listings, avg(price) AS mean_price,
       median(price) AS median_price, avg(price) / (SELECT avg(price) FROM {_PRICED_LISTINGS}) AS price_index
FROM (
    SELECT price, isodow(listed_on) AS weekday, month(listed_on) AS month, year(listed_on) AS year
    FROM {_PRICED_LISTINGS}
) UNPIVOT (part_value FOR calendar_part IN (weekday, month, year))
GROUP BY calendar_part, part_value
"""

PRICE_PER_KM = f"""
WITH rings AS (
    SELECT floor(centre_km)::BIGINT AS ring_km, count(*) AS listings, avg(price) AS mean_price
    FROM {_PRICED_LISTINGS}
    WHERE locality = 'Лумоград' AND centre_km >= 0
    GROUP BY ALL
)
SELECT r.*, r.mean_price - inward.mean_price AS price_change
FROM rings r LEFT JOIN rings inward ON inward.ring_km = r.ring_km - 1
"""

PRICE_GRADIENT = f"""
SELECT rooms, count(*) AS n,
       if(min(centre_km) < max(centre_km), regr_slope(price, centre_km), NULL) AS slope,
       avg(price) - slope * avg(centre_km) AS intercept,
       if(slope IS NULL, NULL, coalesce(({correlation("price", "centre_km")}) ** 2, 1)) AS r_squared
FROM {_PRICED_LISTINGS}
WHERE centre_km IS NOT NULL
GROUP BY rooms
"""

TIME_TO_SELL = """
SELECT locality, avg(days) AS mean_days, max(q1) AS q1_days, median(days) AS median_days,
       max(q3) AS q3_days, count(*) FILTER (days < q1) AS fast,
       count(*) FILTER (days BETWEEN q1 AND q3) AS typical, count(*) FILTER (days > q3) AS slow,
       count(*) FILTER (days IS NULL) AS unsold
FROM (
    SELECT locality, days_on_market AS days,
           quantile_cont(days_on_market, 0.25) OVER (PARTITION BY locality) AS q1,
           quantile_cont(days_on_market, 0.75) OVER (PARTITION BY locality) AS q3
    FROM listings
)
GROUP BY locality
"""

LISTING_MARKET_VALUE = f"""
SELECT listing_id, count(*) OVER alike AS peers,
       median(price / total_area) OVER alike AS peer_price_per_m2,
       total_area * peer_price_per_m2 AS market_value, price / market_value AS price_to_value
FROM {_PRICED_LISTINGS}
WHERE total_area > 0
WINDOW alike AS (PARTITION BY locality, rooms, year(listed_on))
"""

_LOCALITY_STATS = f"""(
SELECT place AS locality, count(*) AS listings, median(centre_km) AS centre_km,
       avg(price / total_area) AS price_per_m2
FROM (SELECT *, {normalize_text("locality")} AS place FROM {_PRICED_LISTINGS})
WHERE total_area > 0 AND place <> ''
GROUP BY ALL
)"""

_PRICE_EXTREME_FLAGS = """
round(price_per_m2 / max(price_per_m2) OVER (), 12) = 1 AS is_highest,
round(price_per_m2 / min(price_per_m2) OVER (), 12) = 1 AS is_lowest
"""

LARGEST_LOCALITIES = f"""
SELECT *, {_PRICE_EXTREME_FLAGS} FROM (FROM {_LOCALITY_STATS} ORDER BY listings DESC, locality LIMIT 10)
"""

FLAT_MARKET_STUDY = f"""
SELECT *, {_PRICE_EXTREME_FLAGS}
FROM (
    FROM {_LOCALITY_STATS} WHERE locality = 'лумоград'
    UNION ALL (
        FROM {_LOCALITY_STATS}
        WHERE locality <> 'лумоград' AND centre_km IS NOT NULL
        ORDER BY centre_km, locality
        LIMIT 9
    )
)
"""

# Sorted prices per room count; ``price_quantiles_approx`` returns values from these lists.
SORTED_PRICES = """
SELECT rooms, list(price ORDER BY price) AS prices
FROM listings
WHERE price IS NOT NULL
GROUP BY rooms
"""

FLAT_SALE_SURVIVAL = f"""
WITH counts AS (
    SELECT locality, coalesce(days_on_market, DATE '2024-03-31' - listed_on)::INT AS days,
           count(days_on_market) AS sold, count(*) - count(days_on_market) AS unsold
    FROM listings
    WHERE days >= 0
    GROUP BY ALL
), grid AS (
    SELECT l.locality, t.days, sold, unsold,
           coalesce(sum(sold + unsold) OVER (PARTITION BY l.locality ORDER BY t.days DESC), 0)
               AS at_risk,
           sum(sold + unsold) OVER (ORDER BY t.days DESC) AS n,
           sum(sold) OVER (PARTITION BY t.days) AS d
    FROM (SELECT DISTINCT locality FROM counts) l
    CROSS JOIN (SELECT DISTINCT days FROM counts) t
    LEFT JOIN counts c ON c.locality IS NOT DISTINCT FROM l.locality AND c.days = t.days
), curves AS (
    SELECT *, product(1 - sold / at_risk) OVER (own ORDER BY days) AS survival,
           sum(coalesce(sold, 0) - d * at_risk / n) OVER own AS excess,
           sum(if(n > 1, d * at_risk * (n - at_risk) * (n - d) / n / n / (n - 1), 0)) OVER own AS v,
           {ratio("excess * excess", "v")} AS statistic
    FROM grid
    WINDOW own AS (PARTITION BY locality)
    QUALIFY sold IS NOT NULL
), localities AS (
    SELECT locality, min(days) FILTER (round(survival, 9) <= 0.5) AS median_days,
           min(if(statistic < 1e-12, 0, statistic)) AS chi2
    FROM curves
    GROUP BY ALL
)
SELECT c.locality, days, at_risk::BIGINT AS at_risk, sold, unsold, survival, median_days, chi2,
       p_value
FROM curves c
JOIN (SELECT *, {chi2_p_value("chi2", "1")} AS p_value FROM localities) l
    ON l.locality IS NOT DISTINCT FROM c.locality
"""
