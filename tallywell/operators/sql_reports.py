"""Reports written in Spark SQL, so that analysts can read and adapt them without Python."""

from datetime import date

from pyspark.sql import DataFrame

from tallywell.operators.quantiles import MEDIAN, summarize
from tallywell.sources.sql import run_sql
from tallywell.workspace import materialize

REPORT_GRAINS = ("week", "month", "quarter", "year")

BOOK_SLICE = """
SELECT book_id, title, author_id, n_pages, published_on
FROM books
WHERE publisher = :publisher
  AND published_on >= :from_date
  AND published_on < :to_date
  AND n_pages >= :least_pages
"""

CATALOG_REPORT = """
SELECT IDENTIFIER(:by),
       count(*) AS titles,
       count(DISTINCT author_id) AS authors,
       avg(n_pages) AS mean_pages,
       min(published_on) AS first_published,
       max(published_on) AS last_published
FROM books
GROUP BY IDENTIFIER(:by)
HAVING count(*) >= :min_titles
"""

FUND_ACTIVITY = """
SELECT fund_id,
       trunc(funded_on, :grain) AS period_start,
       count(*) AS deals,
       count(DISTINCT company_id) AS startups,
       count(amount) AS disclosed_deals,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
       try_divide(CAST(sum(amount) AS DOUBLE), count(amount)) AS mean_amount
FROM investments
GROUP BY ALL
"""

SECTOR_STAKES = """
SELECT sector, year(funded_on) AS funding_year, company_id, round_id, fund_id,
       count(*) AS deals, sum(amount) AS amount
FROM investments
GROUP BY ALL
"""

SECTOR_FUNDINGS = """
SELECT sector, funding_year, company_id, round_id, sum(deals) AS deals,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS raised
FROM sector_stakes
GROUP BY ALL
"""

# The built-in SQL median would process a whole sector in one task, so precomputed medians are joined in.
VENTURE_MARKET = """
WITH volume AS (
    SELECT sector, funding_year, sum(deals) AS deals, count(DISTINCT company_id) AS startups,
           count(*) AS rounds, CAST(sum(raised) AS DECIMAL(28, 2)) AS total_amount
    FROM sector_fundings
    GROUP BY ALL
),
backers AS (
    SELECT sector, funding_year, count(DISTINCT fund_id) AS funds FROM sector_stakes GROUP BY ALL
)
SELECT v.sector, v.funding_year, deals, funds, startups, rounds, total_amount,
       median AS median_round,
       try_divide(
           CAST(total_amount AS DOUBLE), sum(total_amount) OVER (PARTITION BY v.funding_year)
       ) AS year_share
FROM volume v
JOIN backers b ON b.sector <=> v.sector AND b.funding_year <=> v.funding_year
JOIN sector_medians m ON m.sector <=> v.sector AND m.funding_year <=> v.funding_year
"""

POST_ACTIVITY = """
WITH dated AS (
    SELECT event_id, user_id, trunc(CAST(ts AS DATE), :grain) AS period_start FROM posts
),
volume AS (
    SELECT period_start, count(DISTINCT event_id) AS posts FROM dated GROUP BY period_start
),
-- A user has one row per period here, so the window stays small even for the busiest author.
author_periods AS (
    SELECT period_start, min(period_start) OVER (PARTITION BY user_id) AS debut
    FROM (SELECT DISTINCT user_id, period_start FROM dated)
),
authorship AS (
    SELECT period_start, count(*) AS authors, count_if(period_start = debut) AS new_authors
    FROM author_periods
    GROUP BY period_start
)
SELECT period_start, posts, authors, new_authors,
       posts / authors AS posts_per_author,
       CASE WHEN lag(period_start) OVER calendar = trunc(date_sub(period_start, 1), :grain)
            THEN posts / lag(posts) OVER calendar - 1
       END AS posts_growth
FROM volume JOIN authorship USING (period_start)
WINDOW calendar AS (ORDER BY period_start)
"""


def _grain_params(grain: str) -> dict[str, str]:
    if grain not in REPORT_GRAINS:
        raise ValueError(f"grain must be one of {REPORT_GRAINS}, not {grain!r}")
    return {"grain": grain}


def book_slice(
    books: DataFrame, publisher: str, from_date: date, to_date: date, min_pages: int
) -> DataFrame:
    """Return a publisher's books with at least ``min_pages`` pages, published in ``[from_date, to_date)``."""
    params = {
        "publisher": publisher,
        "from_date": from_date,
        "to_date": to_date,
        "least_pages": min_pages,
    }
    return run_sql(books.sparkSession, BOOK_SLICE, {"books": books}, params)


def catalog_report(books: DataFrame, by: str, min_titles: int) -> DataFrame:
    """Report titles, authors, mean pages and publication date range per group of ``min_titles`` or more."""
    params = {"by": by, "min_titles": min_titles}
    return run_sql(books.sparkSession, CATALOG_REPORT, {"books": books}, params)


def fund_activity(investments: DataFrame, grain: str) -> DataFrame:
    """Report deals, startups and amounts invested per fund and period; undated deals get a null period."""
    tables = {"investments": investments}
    return run_sql(
        investments.sparkSession, FUND_ACTIVITY, tables, _grain_params(grain)
    )


def venture_market(investments: DataFrame) -> DataFrame:
    """Report deals, funds, startups and amounts raised per sector and year, scanning the input only once."""
    spark = investments.sparkSession
    stakes = materialize(run_sql(spark, SECTOR_STAKES, {"investments": investments}))
    funding_rounds = materialize(
        run_sql(spark, SECTOR_FUNDINGS, {"sector_stakes": stakes})
    )
    medians = summarize(funding_rounds, "raised", ["sector", "funding_year"], MEDIAN)
    tables = {
        "sector_stakes": stakes,
        "sector_fundings": funding_rounds,
        "sector_medians": medians,
    }
    return run_sql(spark, VENTURE_MARKET, tables)


def post_activity(posts: DataFrame, grain: str) -> DataFrame:
    """Report posts, authors, first-time authors and period-over-period post growth for each period."""
    return run_sql(
        posts.sparkSession, POST_ACTIVITY, {"posts": posts}, _grain_params(grain)
    )
