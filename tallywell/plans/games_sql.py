"""DuckDB reference queries for the results of the ``games`` plans with default arguments."""

from tallywell.plans.shared_sql import correlation, money, ratio, student_p_value

_GAMES = r"""
SELECT * REPLACE (
           if(regexp_full_match(user_score, '[0-9]{1,2}(\.[0-9]+)?'), user_score, NULL)::DOUBLE
               AS user_score
       ),
       coalesce(list_sum([na_sales, eu_sales, jp_sales, other_sales]), 0) AS sales
FROM games
"""

_RECENT_GAMES = (
    f"{_GAMES} WHERE release_year > (SELECT max(release_year) FROM games) - 5"
)

SALES_MATRIX_BY_REGION = f"""
SELECT dimension, value, count(*) AS games,
       {money("sum(na_sales)")} AS na, {money("sum(eu_sales)")} AS eu,
       {money("sum(jp_sales)")} AS jp, {money("sum(other_sales)")} AS other,
       {money("sum(sales)")} AS total
FROM ({_GAMES}) UNPIVOT INCLUDE NULLS (value FOR dimension IN (genre, platform))
GROUP BY ALL
"""

PLATFORM_SALES_TREND = f"""
WITH years AS (
    SELECT platform, release_year, count(*) AS releases, {money("sum(sales)")} AS sales
    FROM ({_GAMES})
    WHERE release_year IS NOT NULL
    GROUP BY ALL
)
SELECT y.*,
       dense_rank() OVER (PARTITION BY y.release_year ORDER BY y.sales DESC)::INT AS sales_rank,
       {ratio("y.sales", "earlier.sales")} - 1 AS growth
FROM years y
LEFT JOIN years earlier
    ON earlier.platform IS NOT DISTINCT FROM y.platform
    AND earlier.release_year = y.release_year::BIGINT - 1
"""

PLATFORM_LIFESPANS = f"""
SELECT platform, min(release_year) AS first_year,
       first(release_year ORDER BY trend.sales DESC, release_year) AS peak_year,
       max(release_year) AS last_year, last_year::BIGINT - first_year + 1 AS lifespan,
       {money("sum(sales)")} AS sales,
       last_year = (SELECT max(release_year) FROM games) AS is_current
FROM ({PLATFORM_SALES_TREND}) trend
GROUP BY platform
"""

GAME_SUCCESS_FACTORS = f"""
WITH factors AS (
    SELECT platform, feature, count(score) AS n,
           {correlation("score", "if(score IS NULL, NULL, sales)")} AS correlation
    FROM ({_RECENT_GAMES}) UNPIVOT INCLUDE NULLS (score FOR feature IN (critic_score, user_score))
    GROUP BY ALL
)
SELECT *, if(correlation IS NULL, NULL, rank() OVER strength)::INT AS factor_rank
FROM factors
WINDOW strength AS (PARTITION BY platform ORDER BY round(abs(correlation), 9) DESC NULLS LAST)
"""

GAME_SCORE_T_TESTS = f"""
WITH samples AS (
    SELECT dimension, name, count(user_score) AS n, avg(user_score) AS mean,
           if(min(user_score) = max(user_score), 0, var_samp(user_score)) AS variance
    FROM ({_RECENT_GAMES}) UNPIVOT (name FOR dimension IN (platform, genre))
    GROUP BY ALL
    HAVING n >= 2
),
pairs AS (
    SELECT a.dimension, a.name AS group_a, b.name AS group_b, a.n AS n_a, b.n AS n_b,
           a.n + b.n - 2 AS dof,
           ((a.n - 1) * a.variance + (b.n - 1) * b.variance) / dof AS pooled,
           a.variance / a.n AS error_a, b.variance / b.n AS error_b,
           {ratio("a.mean - b.mean", "sqrt(pooled * (1 / a.n + 1 / b.n))")} AS t,
           {ratio("a.mean - b.mean", "sqrt(error_a + error_b)")} AS welch_t,
           error_a ** 2 / (a.n - 1) + error_b ** 2 / (b.n - 1) AS error_spread,
           {ratio("(error_a + error_b) ** 2", "error_spread")} AS welch_dof
    FROM samples a JOIN samples b ON a.dimension = b.dimension AND a.name < b.name
)
SELECT dimension, group_a, group_b, n_a, n_b, t, {student_p_value("t", "dof")} AS p_value,
       welch_t, {student_p_value("welch_t", "welch_dof")} AS welch_p_value,
       coalesce(p_value < 0.05, false) AS reject
FROM pairs
"""

GAME_MARKET_STUDY = f"""
WITH totals AS (
    SELECT replace(region, '_sales', '') AS region, dimension, value, {money("sum(sold)")} AS sales
    FROM ({_RECENT_GAMES})
    UNPIVOT INCLUDE NULLS (value FOR dimension IN (platform, genre, age_rating))
    UNPIVOT INCLUDE NULLS (sold FOR region IN (na_sales, eu_sales, jp_sales, other_sales))
    GROUP BY ALL
)
SELECT region, dimension,
       row_number() OVER (market ORDER BY sales DESC, value NULLS LAST)::INT AS place,
       value, sales, {ratio("sales", "sum(sales) OVER market")} AS share
FROM totals
WINDOW market AS (PARTITION BY region, dimension)
QUALIFY place <= 5
"""

GENRE_POPULARITY_TREND = f"""
SELECT genre, release_year, releases, total AS sales,
       {ratio("total", "sum(total) OVER (PARTITION BY release_year)")} AS year_share,
       quartiles[1]::DOUBLE AS q1_sales, quartiles[2]::DOUBLE AS median_sales,
       quartiles[3]::DOUBLE AS q3_sales, {ratio("best", "total")} AS top_release_share,
       rank() OVER (PARTITION BY release_year ORDER BY total DESC)::INT AS sales_rank,
       rank() OVER (PARTITION BY release_year ORDER BY quartiles[2] DESC)::INT AS median_rank
FROM (
    SELECT genre, release_year, count(*) AS releases, {money("sum(sales)")} AS total,
           max(sales) AS best, quantile_cont(sales::DECIMAL(38, 8), [0.25, 0.5, 0.75]) AS quartiles
    FROM ({_GAMES})
    WHERE release_year IS NOT NULL
    GROUP BY ALL
)
"""
