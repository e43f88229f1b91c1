"""DuckDB reference queries for the ``ventures`` plans."""

from tallywell.plans.shared_sql import money

STARTUP_FUNDING_HISTORY = f"""
WITH fundings AS (
    SELECT company_id, round_id, min(funded_on) AS funded_on, list(DISTINCT fund_id) AS backers,
           sum(amount)::DECIMAL(28, 2) AS raised
    FROM investments
    GROUP BY ALL
)
SELECT company_id, round_id, row_number() OVER history::INT AS round_no, funded_on,
       len(backers) AS funds,
       funds - len(list_intersect(backers, coalesce(flatten(list(backers) OVER earlier), [])))
           AS new_funds,
       raised, {money("sum(raised) OVER history")} AS raised_to_date,
       (funded_on - lag(funded_on) OVER history)::INT AS days_since_previous
FROM fundings
WINDOW history AS (PARTITION BY company_id ORDER BY funded_on NULLS LAST, round_id),
       earlier AS (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

FUND_ACTIVITY_REPORT = """
SELECT fund_id, year(funded_on)::INT AS funding_year, count(*) AS deals,
       count(DISTINCT company_id) AS startups, count(amount) AS disclosed_deals,
       sum(amount)::DECIMAL(28, 2) AS total_amount, avg(amount) AS mean_amount
FROM investments
GROUP BY ALL
"""

FUND_COINVESTMENT = """
WITH stakes AS (
    SELECT *, count(*) OVER (PARTITION BY fund_id) AS activity
    FROM (
        SELECT DISTINCT company_id, round_id, fund_id,
               min(funded_on) OVER (PARTITION BY company_id, round_id) AS dated
        FROM investments
    )
)
SELECT a.fund_id AS fund_a, b.fund_id AS fund_b, count(*) AS shared_rounds,
       count(DISTINCT company_id) AS shared_startups,
       min(a.dated) AS first_shared, max(a.dated) AS last_shared,
       count(*) / (max(a.activity + b.activity) - count(*)) AS overlap
FROM stakes a JOIN stakes b USING (company_id, round_id)
WHERE a.fund_id < b.fund_id
GROUP BY ALL
"""
