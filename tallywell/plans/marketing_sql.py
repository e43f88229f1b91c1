"""DuckDB reference queries for the ``marketing`` plans with their default arguments."""

from tallywell.plans.shared_sql import FIRST_VISITS, ORDERS, PROFILES, money, ratio

_DEDUPLICATED_AD_COSTS = "SELECT DISTINCT * FROM ad_costs"

_MATURE_USERS = f"""
SELECT *, coalesce(spend::DOUBLE / count(*) OVER (PARTITION BY first_date, channel), 0) AS cost
FROM ({PROFILES})
LEFT JOIN (SELECT dt AS first_date, channel, sum(cost) AS spend FROM ({_DEDUPLICATED_AD_COSTS}) GROUP BY ALL)
    USING (first_date, channel)
WHERE first_date <= DATE '2024-04-01' - 28
"""

# One row per mature user and age in days, with cumulative revenue and order count.
_USER_METRICS_BY_AGE = f"""
SELECT u.user_id, channel, device, country, cost, age::INT AS age,
       coalesce(sum(revenue), 0) AS earned, count(order_id) AS orders
FROM (SELECT * FROM ({_MATURE_USERS}), range(28) ages(age)) u
LEFT JOIN ({ORDERS}) o
    ON o.user_id = u.user_id AND o.ts >= first_ts AND o.ts::DATE - first_date <= age
GROUP BY ALL
"""

_SEGMENT_METRICS_BY_AGE = f"""
SELECT dimension, segment, age, count(*) AS users, sum(earned) AS earned,
       round(fsum(cost), 10) AS cost
FROM ({_USER_METRICS_BY_AGE}) UNPIVOT INCLUDE NULLS (segment FOR dimension IN (channel, device, country))
GROUP BY ALL
"""


def _roi_curves_sql(dimension: str) -> str:
    return f"""
    SELECT segment AS {dimension}, age, users, {ratio("earned", "users")} AS ltv,
           cost / users AS cac, {ratio("earned", "cost")} AS roi
    FROM ({_SEGMENT_METRICS_BY_AGE})
    WHERE dimension = '{dimension}'
    """


USER_PROFILES = (
    f"SELECT user_id, first_ts, channel, device, country, is_payer FROM ({PROFILES})"
)

DEVICE_BREAKDOWN = f"""
SELECT country, device, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS user_share,
       count(*) FILTER (is_payer) AS payers, payers / users AS payer_share
FROM ({PROFILES})
GROUP BY country, device
"""

PAYING_CHANNELS = f"""
SELECT *, payers / users AS payer_share, rank() OVER (ORDER BY payers DESC)::INT AS payer_rank
FROM (
    SELECT channel, count(*) AS users, count(*) FILTER (is_payer) AS payers
    FROM ({PROFILES})
    GROUP BY channel
)
"""

PURCHASES_WITH_PROFILE = f"""
SELECT order_id, user_id, ts, revenue, first_ts, channel, device, country,
       (ts::DATE - first_date)::INT AS age_days
FROM ({ORDERS}) LEFT JOIN ({FIRST_VISITS}) USING (user_id)
"""

AD_SPEND_BY_CHANNEL = f"""
SELECT *, {ratio("spend", "sum(spend) OVER (PARTITION BY grain, period_start)")} AS share
FROM (
    SELECT grain, date_trunc(grain, dt)::DATE AS period_start, channel,
           {money("sum(cost)")} AS spend
    FROM ({_DEDUPLICATED_AD_COSTS}), (VALUES ('week'), ('month')) grains(grain)
    GROUP BY ALL
)
"""

DAILY_SPEND_DENSE = f"""
WITH days AS (
    SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM ad_costs
),
daily AS (
    SELECT s.channel, s.campaign_id, s.dt, {money("sum(cost)")} AS spend
    FROM (SELECT * FROM (SELECT DISTINCT channel, campaign_id FROM ad_costs), days) s
    LEFT JOIN ({_DEDUPLICATED_AD_COSTS}) b
        ON b.channel = s.channel AND b.dt = s.dt
        AND b.campaign_id IS NOT DISTINCT FROM s.campaign_id
    GROUP BY ALL
)
SELECT *, {money("sum(spend) OVER campaign")} AS running_spend
FROM daily
WINDOW campaign AS (PARTITION BY channel, campaign_id ORDER BY dt)
"""

ACQUISITION_COST = f"""
WITH users AS ({FIRST_VISITS}),
facts AS (
    SELECT first_date AS dt, channel, user_id FROM users
    UNION ALL BY NAME
    SELECT dt, channel, cost,
           EXISTS (FROM users WHERE first_date = b.dt AND users.channel = b.channel) AS allocated
    FROM ({_DEDUPLICATED_AD_COSTS}) b
)
SELECT date_trunc('month', dt)::DATE AS month_start, channel, count(user_id) AS new_users,
       {money("sum(cost) FILTER (allocated)")} AS allocated_spend,
       {money("sum(cost) FILTER (NOT allocated)")} AS unallocated_spend,
       {ratio("allocated_spend", "new_users")} AS cac
FROM facts
GROUP BY month_start, channel
"""

COHORT_ACTIVITY = """
WITH users AS (
    SELECT date_trunc('week', min(ts))::DATE AS cohort_week,
           list(date_trunc('week', ts)::DATE) AS weeks
    FROM visits
    GROUP BY user_id
)
SELECT cohort_week, age::INT AS age, count(*) AS cohort_size,
       count(*) FILTER (list_contains(weeks, cohort_week + 7 * age::INT)) AS active_users
FROM users, range(8) ages(age)
WHERE cohort_week <= DATE '2024-04-01' - 56
GROUP BY ALL
"""

RETENTION_CURVE = f"""
SELECT channel, is_payer, age::INT AS age, count(*) AS users,
       count(*) FILTER (list_contains(days, first_date + age::INT)) AS retained,
       retained / users AS retention
FROM ({_MATURE_USERS})
JOIN (SELECT user_id, list(ts::DATE) AS days FROM visits GROUP BY ALL) USING (user_id),
    range(28) ages(age)
GROUP BY channel, is_payer, age
"""

COHORT_LTV = f"""
WITH user_ages AS (
    SELECT *, date_trunc('month', first_ts)::DATE AS cohort_month
    FROM ({FIRST_VISITS}), range(3) ages(age)
    WHERE cohort_month <= DATE '2024-01-01'
),
totals AS (
    SELECT cohort_month, country, age::INT AS age, count(DISTINCT u.user_id) AS users,
           {money("sum(revenue)")} AS revenue
    FROM user_ages u
    LEFT JOIN ({ORDERS}) o
        ON o.user_id = u.user_id AND o.ts >= first_ts
        AND date_diff('month', cohort_month, o.ts::DATE) = age
    GROUP BY ALL
)
SELECT *, {ratio("sum(revenue) OVER cohort", "users")} AS ltv
FROM totals
WINDOW cohort AS (PARTITION BY cohort_month, country ORDER BY age)
"""

CONVERSION_CURVE = f"""
SELECT device, age, count(*) AS users, count(*) FILTER (orders > 0) AS converted,
       converted / users AS conversion
FROM ({_USER_METRICS_BY_AGE})
GROUP BY device, age
"""

PAYBACK_BY_CHANNEL_COUNTRY = f"""
SELECT dimension, segment, max(users) AS users, max(roi) FILTER (age = 27) AS final_roi,
       min(age) FILTER (roi >= 1) AS payback_age
FROM (SELECT *, {ratio("earned", "cost")} AS roi FROM ({_SEGMENT_METRICS_BY_AGE}))
WHERE dimension <> 'device'
GROUP BY ALL
"""

LOSS_DRIVERS = f"""
SELECT dimension, segment, users, earned - cost AS profit,
       {ratio("earned / users", "sum(earned) OVER everyone / sum(users) OVER everyone")}
           AS ltv_index,
       {ratio("cost / users", "round(sum(cost) OVER everyone, 9) / sum(users) OVER everyone")}
           AS cac_index,
       rank() OVER (everyone ORDER BY round(earned - cost, 2))::INT AS loss_rank
FROM ({_SEGMENT_METRICS_BY_AGE})
WHERE age = 27
WINDOW everyone AS (PARTITION BY dimension)
"""

ROI_BY_COUNTRY = _roi_curves_sql("country")

AD_PAYBACK_REPORT = _roi_curves_sql("channel")

CHANNEL_PAYBACK_WITHIN_COUNTRY = f"""
SELECT country, channel, max(users) AS users, max(spent / users) FILTER (age = 27) AS cac,
       max({ratio("income", "users")}) FILTER (age = 27) AS ltv,
       max(roi) FILTER (age = 27) AS final_roi, min(age) FILTER (roi >= 1) AS payback_age
FROM (
    SELECT country, channel, age, count(*) AS users, sum(earned) AS income,
           round(fsum(cost), 10) AS spent, {ratio("income", "spent")} AS roi
    FROM ({_USER_METRICS_BY_AGE})
    GROUP BY country, channel, age
)
GROUP BY ALL
"""
