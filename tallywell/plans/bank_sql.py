"""DuckDB SQL reference queries for the exact results of ``bank`` with default arguments."""

from tallywell.plans.shared_sql import (
    chi2_p_value,
    mann_whitney,
    ratio,
    student_p_value,
)

_FEATURES = "SELECT unnest(['age', 'credit_score', 'balance', 'salary', 'n_products']) AS feature"

_FEATURE_VALUES = """
FROM (
    SELECT city, churned,
           COLUMNS('age|credit_score|balance|salary|n_products|has_card|is_active')::DOUBLE
    FROM bank_clients
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (city, churned))))
"""

_CHURN_RATES = f"""
leavers / clients AS churn_rate,
{ratio("leavers / clients", "SELECT avg(churned::INT) FROM bank_clients")} AS rate_ratio,
rank() OVER (ORDER BY leavers / clients DESC)::INT AS churn_rank
"""


def _client_share_sql(predicate: str) -> str:
    total_count = f"SELECT count(*) FROM bank_clients WHERE {predicate}"
    return ratio(f"count(*) FILTER ({predicate})", total_count)


def _bin(column: str) -> str:
    cents = f"({column}::DECIMAL(30, 2) * 100)::HUGEINT"
    low = f"min({cents}) OVER ()"
    high = f"max({cents}) OVER ()"
    bin_index = f"least(10 * ({cents} - {low}) // greatest({high} - {low}, 1), 9)"
    return f"if({column} IS NULL, NULL, {bin_index}) AS {column}"


CHURN_PORTRAIT = f"""
WITH numbers AS (FROM ({_FEATURES}) LEFT JOIN ({_FEATURE_VALUES}) USING (feature))
SELECT feature, 'share' AS statistic, category,
       {_client_share_sql("churned")} AS leavers, {_client_share_sql("NOT churned")} AS stayers
FROM (SELECT churned, COLUMNS('city|gender|has_card|is_active')::VARCHAR FROM bank_clients)
UNPIVOT INCLUDE NULLS (category FOR feature IN (city, gender, has_card, is_active))
GROUP BY feature, category
UNION ALL
SELECT feature, 'mean', NULL, avg(value) FILTER (churned), avg(value) FILTER (NOT churned)
FROM numbers GROUP BY feature
UNION ALL
SELECT feature, 'median', NULL, median(value) FILTER (churned), median(value) FILTER (NOT churned)
FROM numbers GROUP BY feature
"""

CHURN_HYPOTHESIS_TESTS = f"""
WITH samples AS (
    SELECT feature, churned AS in_a, value,
           if(min(value) OVER sample = max(value) OVER sample, 0, value - avg(value) OVER sample)
               AS deviation
    FROM ({_FEATURES}) LEFT JOIN ({_FEATURE_VALUES}) USING (feature)
    WINDOW sample AS (PARTITION BY feature, churned)
),
student AS (
    SELECT feature, count(value) FILTER (in_a) AS n_leavers,
           count(value) FILTER (NOT in_a) AS n_stayers, avg(value) FILTER (in_a) AS mean_leavers,
           avg(value) FILTER (NOT in_a) AS mean_stayers,
           if(n_leavers * n_stayers > 1, n_leavers + n_stayers - 2, NULL) AS dof,
           sum(deviation ** 2) / dof * {ratio("n_leavers + n_stayers", "n_leavers * n_stayers")}
               AS squared_error,
           {ratio("mean_leavers - mean_stayers", "sqrt(squared_error)")} AS t
    FROM samples
    GROUP BY feature
)
SELECT student.* EXCLUDE (dof, squared_error), {student_p_value("t", "dof")} AS t_p_value,
       u, u_p_value
FROM student LEFT JOIN ({mann_whitney("samples", "feature")}) USING (feature)
"""

CHURN_RISK_SEGMENTS = f"""
WITH attributes AS (
    FROM (
        SELECT client_id, churned, (floor(age / 10) * 10)::BIGINT::VARCHAR AS age_band,
               COLUMNS('city|gender|has_card|is_active|n_products')::VARCHAR
        FROM bank_clients
    ) UNPIVOT (value FOR attribute IN (COLUMNS(* EXCLUDE (client_id, churned))))
),
memberships AS (
    SELECT a.attribute AS attribute_a, a.value AS value_a, b.attribute AS attribute_b,
           b.value AS value_b, a.churned
    FROM attributes a JOIN attributes b ON a.client_id = b.client_id AND a.attribute < b.attribute
    UNION ALL
    SELECT attribute, value, NULL, NULL, churned FROM attributes
)
SELECT *, {_CHURN_RATES}
FROM (
    SELECT * EXCLUDE churned, count(*) AS clients, count(*) FILTER (churned) AS leavers
    FROM memberships
    GROUP BY ALL
)
WHERE clients >= 30
"""

HYPOTHESIS_TEST_CHOICE = f"""
WITH samples AS (
    SELECT city, feature, churned, count(value) AS n, bool_and(value IN (0, 1)) AS is_binary,
           min(value) = max(value) AS is_constant,
           if(is_constant, 0, var_samp(value)) AS variance,
           if(is_constant, 0, {ratio("avg(deviation ** 3)", "avg(deviation ** 2) ** 1.5")}) AS skew
    FROM (
        SELECT *, value - avg(value) OVER (PARTITION BY city, feature, churned) AS deviation
        FROM ({_FEATURE_VALUES})
    )
    GROUP BY city, feature, churned
)
SELECT city, feature, coalesce(max(n) FILTER (churned), 0) AS n_leavers,
       coalesce(max(n) FILTER (NOT churned), 0) AS n_stayers,
       CASE WHEN n_leavers = 0 OR n_stayers = 0 THEN 'none'
            WHEN bool_and(is_binary) THEN 'z_test'
            WHEN min(n) < 30 OR round(max(abs(skew)), 9) > 1 THEN 'mann_whitney'
            WHEN max(variance) > 2.000000001 * min(variance) THEN 'welch'
            ELSE 'student'
       END AS method
FROM samples
GROUP BY city, feature
"""

CLIENT_CONTINGENCY_CHI2 = f"""
WITH binned AS (
    SELECT * REPLACE ({", ".join(map(_bin, ["age", "credit_score", "balance", "salary"]))})
    FROM bank_clients
),
attributes AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM binned)
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE client_id)))
),
names AS (SELECT column_name AS name FROM (DESCRIBE bank_clients) WHERE name <> 'client_id'),
filled AS (
    SELECT a.name AS column_a, b.name AS column_b, a.value AS x, b.value AS y, count(*) AS observed
    FROM attributes a JOIN attributes b ON a.client_id = b.client_id AND a.name < b.name
    GROUP BY ALL
),
cells AS (
    SELECT column_a, column_b, x, y, coalesce(observed, 0) AS seen,
           in_x * in_y / sum(observed) OVER (PARTITION BY column_a, column_b) AS expected
    FROM (SELECT column_a, column_b, x, sum(observed) AS in_x FROM filled GROUP BY ALL)
    JOIN (SELECT column_a, column_b, y, sum(observed) AS in_y FROM filled GROUP BY ALL)
        USING (column_a, column_b)
    LEFT JOIN filled USING (column_a, column_b, x, y)
),
tests AS (
    SELECT a.name AS column_a, b.name AS column_b, coalesce(sum(seen), 0)::BIGINT AS n,
           if(least(count(DISTINCT x), count(DISTINCT y)) > 1,
              sum((seen - expected) ** 2 / expected), NULL) AS chi2,
           if(chi2 IS NULL, NULL, (count(DISTINCT x) - 1) * (count(DISTINCT y) - 1)) AS dof
    FROM names a
    JOIN names b ON a.name < b.name
    LEFT JOIN cells ON cells.column_a = a.name AND cells.column_b = b.name
    GROUP BY a.name, b.name
)
SELECT *, {chi2_p_value("chi2", "dof")} AS p_value FROM tests
"""

_SEGMENT_CASE = """
CASE WHEN NOT is_active AND n_products >= 3 THEN 'inactive_multi_product'
     WHEN NOT is_active AND balance >= 500000 THEN 'inactive_wealthy'
     WHEN gender = 'M' AND age BETWEEN 50 AND 59 THEN 'men_in_fifties'
     WHEN NOT has_card THEN 'no_card'
     ELSE 'other'
END
"""


def _population_aggs_sql(aggregate: str) -> str:
    return f"""
    {aggregate} FILTER (own = segment) AS in_segment,
    {aggregate} FILTER (own = segment AND churned) AS in_leavers, {aggregate} AS in_bank,
    avg(churned::INT) FILTER (own = segment) > avg(churned::INT) AS churn_prone
    """


CHURN_SEGMENT_PORTRAITS = f"""
WITH clients AS (SELECT *, {_SEGMENT_CASE} AS own FROM bank_clients),
segments AS (SELECT DISTINCT own AS segment FROM clients),
numbers AS (
    FROM (
        SELECT own, churned, COLUMNS('age|credit_score|balance|salary|n_products')::DOUBLE
        FROM clients
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (own, churned))))
),
labels AS (
    FROM (SELECT own, churned, COLUMNS('city|gender|has_card|is_active')::VARCHAR FROM clients)
    UNPIVOT INCLUDE NULLS (label FOR feature IN (city, gender, has_card, is_active))
)
SELECT segment, feature, 'share' AS statistic, category,
       {_population_aggs_sql("avg((label IS NOT DISTINCT FROM category)::INT)")}
FROM segments, labels JOIN (SELECT DISTINCT feature, label AS category FROM labels) USING (feature)
GROUP BY ALL
UNION ALL
SELECT segment, feature, 'mean', NULL, {_population_aggs_sql("favg(value)")}
FROM segments, numbers
GROUP BY ALL
UNION ALL
SELECT segment, feature, 'median', NULL, {_population_aggs_sql("median(value)")}
FROM segments, numbers
GROUP BY ALL
"""

BANK_CHURN_STUDY = f"""
SELECT *, {_CHURN_RATES}
FROM (
    SELECT {_SEGMENT_CASE} AS segment, count(*) AS clients, count(*) FILTER (churned) AS leavers
    FROM bank_clients
    GROUP BY ALL
)
"""


def _quartile_band_sql(column: str) -> str:
    quartiles = f"""
    SELECT coalesce(quantile_cont({column}::DECIMAL(28, 4), [0.25, 0.5, 0.75]), [])
    FROM bank_clients WHERE client_id % 5 <> 0
    """
    num_cuts_below = (
        f"SELECT count(*) FROM unnest(({quartiles})) cuts(cut) WHERE cut < c.{column}"
    )
    return f"if({column} IS NULL, NULL, 1 + ({num_cuts_below}))::INT"


_RULE_ATTRIBUTES = (
    *("city", "gender", "n_products", "has_card", "is_active"),
    *("age_band", "score_band", "balance_band", "salary_band"),
)

CHURN_RULE_SEARCH = f"""
WITH banded AS (
    SELECT *, client_id % 5 = 0 AS held, (floor(age / 10) * 10)::INT AS age_band,
           {_quartile_band_sql("credit_score")} AS score_band,
           {_quartile_band_sql("balance")} AS balance_band, {_quartile_band_sql("salary")} AS salary_band
    FROM bank_clients c
), rules AS MATERIALIZED (
    SELECT {", ".join(_RULE_ATTRIBUTES)},
           count(*) FILTER (NOT held) AS clients, count(*) FILTER (NOT held AND churned) AS leavers,
           leavers / clients AS churn_rate,
           count(*) FILTER (held) AS held_clients,
           count(*) FILTER (held AND churned) AS held_leavers
    FROM banded
    GROUP BY CUBE ({", ".join(_RULE_ATTRIBUTES)})
    HAVING {" AND ".join(f"(grouping({name}) = 1 OR {name} IS NOT NULL)" for name in _RULE_ATTRIBUTES)}
       AND clients >= 30 AND 200 * clients >= (SELECT count(*) FROM banded WHERE NOT held)
)
SELECT r.*, held_leavers * all_clients > all_leavers * held_clients AS confirmed
FROM rules r, (
    SELECT count(*) AS all_clients, count(*) FILTER (churned) AS all_leavers FROM banded WHERE held
)
WHERE ({" OR ".join(f"r.{name} IS NOT NULL" for name in _RULE_ATTRIBUTES)}) AND 1 = (
    SELECT count(*) FROM rules s
    WHERE s.churn_rate >= r.churn_rate
      AND {" AND ".join(f"(s.{name} IS NULL OR s.{name} = r.{name})" for name in _RULE_ATTRIBUTES)}
)
"""
