"""DuckDB reference queries for the ``experiments`` plans with their default arguments."""

from tallywell.plans.product import SALES_FUNNEL
from tallywell.plans.shared_sql import (
    FIRST_VISITS,
    ORDERS,
    PARTICIPANTS,
    arm_funnels,
    chi2_p_value,
    mann_whitney,
    money,
    normal_p_value,
    numbered_steps,
    ratio,
    two_proportion_z,
)

_BONFERRONI_P_VALUE = (
    "CASE WHEN p_value IS NOT NULL THEN least(p_value * count(p_value) OVER (), 1) END"
)

_REVENUE_TEST_CTES = f"""
participants AS (FROM ({PARTICIPANTS}) WHERE test_name = 'checkout' AND arm IN ('A', 'B')),
placed AS (FROM ({ORDERS}) JOIN participants USING (user_id) WHERE ts >= enrolled_on)
"""


def _anomalous_users_sql(orders: str) -> str:
    return f"""
    SELECT user_id
    FROM {orders}
    GROUP BY user_id
    HAVING max(revenue) > (SELECT round(quantile_cont(revenue::DOUBLE, 0.99), 6) FROM {orders})
        OR count(*) > (
            SELECT round(quantile_cont(n, 0.99), 6)
            FROM (SELECT count(*) AS n FROM {orders} GROUP BY user_id)
        )
    """


def _funnel_z_tests_sql(
    test_name: str, steps: tuple[str, ...], comparisons: str, days: int | None = None
) -> str:
    """Build SQL for a two-proportion z-test per funnel step and comparison.

    ``comparisons`` holds SQL ``VALUES`` rows, each with a name and two lists of arms to pool.
    """

    def pooled_sum(column: str, arms: str) -> str:
        return f"coalesce(sum({column}) FILTER (list_contains({arms}, arm)), 0)::BIGINT"

    return f"""
    SELECT *, {two_proportion_z("users_a", "n_a", "users_b", "n_b")} AS z,
           {normal_p_value("z")} AS p_value
    FROM (
        SELECT comparison, s.step, s.event_type,
               {pooled_sum("participants", "a")} AS n_a, {pooled_sum("participants", "b")} AS n_b,
               {pooled_sum("users", "a")} AS users_a, {pooled_sum("users", "b")} AS users_b
        FROM (FROM ({numbered_steps(steps)}), (VALUES {comparisons}) pools(comparison, a, b)) s
        LEFT JOIN ({arm_funnels(steps, days)}) f ON f.step = s.step AND test_name = '{test_name}'
        GROUP BY ALL
    )
    """


EXPERIMENT_AUDIT = """
WITH audience AS (
    SELECT user_id, min(enrolled_on) AS first_on, max(enrolled_on) AS last_on,
           count(DISTINCT arm) AS arms
    FROM enrolments
    WHERE test_name = 'recommender'
    GROUP BY user_id
)
SELECT 'audience_size' AS rule, count(*) AS observed, count(*) >= 500 AS passed FROM audience
UNION ALL
SELECT 'enrolment_dates', count(*), count(*) = 0
FROM audience WHERE first_on < DATE '2023-11-13' OR last_on > DATE '2023-12-24'
UNION ALL
SELECT 'several_arms', count(*), count(*) = 0 FROM audience WHERE arms > 1
UNION ALL
SELECT 'other_tests', count(*), count(*) = 0
FROM audience WHERE user_id IN (SELECT user_id FROM enrolments WHERE test_name <> 'recommender')
UNION ALL
SELECT 'log_coverage', count(*), 100 * count(*) >= 95 * (SELECT count(*) FROM audience)
FROM audience a
SEMI JOIN app_log e ON e.user_id = a.user_id AND ts >= first_on AND ts < first_on + 14
"""

TRAFFIC_SPLIT_CHECK = f"""
WITH planned AS (
    SELECT test_name, unnest(if(test_name = 'fonts', ['A1', 'A2', 'B'], ['A', 'B'])) AS arm
    FROM (SELECT DISTINCT test_name FROM enrolments)
),
sizes AS (
    SELECT test_name, arm, count(DISTINCT user_id) AS users,
           avg(count(DISTINCT user_id)) OVER (PARTITION BY test_name) AS expected
    FROM planned LEFT JOIN enrolments USING (test_name, arm)
    GROUP BY test_name, arm
),
tests AS (
    SELECT *, sum({ratio("(users - expected) ** 2", "expected")}) OVER test AS chi2,
           count(*) OVER test - 1 AS dof
    FROM sizes
    WINDOW test AS (PARTITION BY test_name)
)
SELECT * EXCLUDE dof, {chi2_p_value("chi2", "dof")} AS p_value,
       coalesce(p_value < 0.05, false) AS mismatch
FROM tests
"""

AUDIENCE_OVERLAP = """
WITH audiences AS (
    SELECT test_name, arm, list(DISTINCT user_id) AS users FROM enrolments GROUP BY ALL
)
SELECT a.test_name AS test_a, a.arm AS arm_a, b.test_name AS test_b, b.arm AS arm_b,
       len(list_intersect(a.users, b.users)) AS in_both, len(a.users) - in_both AS only_a,
       len(b.users) - in_both AS only_b, len(list_distinct(a.users || b.users)) AS in_either
FROM audiences a JOIN audiences b ON [a.test_name, a.arm] < [b.test_name, b.arm]
"""

PARTICIPANT_EVENTS_IN_HORIZON = f"""
SELECT event_id, user_id, test_name, arm, ts, event_type, (ts::DATE - enrolled_on)::INT AS age_days
FROM (FROM app_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)
JOIN ({PARTICIPANTS}) USING (user_id)
WHERE age_days BETWEEN 0 AND 13
"""

FUNNEL_BY_ARM = f"""
SELECT test_name, arm, step, event_type, participants,
       coalesce(lag(users) OVER funnel, participants) AS entered, users,
       {ratio("users", "lag(users) OVER funnel")} AS from_previous,
       {ratio("users", "first(users) OVER funnel")} AS from_first
FROM ({arm_funnels(SALES_FUNNEL)})
WINDOW funnel AS (PARTITION BY test_name, arm ORDER BY step)
"""

FUNNEL_BOTTLENECK = f"""
SELECT test_name, arm, step, event_type, entered, entered - users AS lost,
       users / entered AS conversion
FROM ({FUNNEL_BY_ARM})
WHERE entered > 0
QUALIFY row_number() OVER (PARTITION BY test_name, arm ORDER BY conversion, step) = 1
"""

SEGMENT_CONVERSION_TESTS = f"""
WITH users AS (
    SELECT arm, channel, device, country,
           EXISTS (
               FROM purchases o
               WHERE o.user_id = p.user_id AND ts >= enrolled_on AND ts < enrolled_on + 14
           ) AS converted
    FROM ({PARTICIPANTS}) p JOIN ({FIRST_VISITS}) USING (user_id)
    WHERE test_name = 'recommender' AND arm IN ('A', 'B')
),
counts AS (
    SELECT dimension, segment,
           count(*) FILTER (arm = 'A') AS n_a, count(*) FILTER (arm = 'B') AS n_b,
           count(*) FILTER (arm = 'A' AND converted) AS buyers_a,
           count(*) FILTER (arm = 'B' AND converted) AS buyers_b
    FROM users UNPIVOT INCLUDE NULLS (segment FOR dimension IN (channel, device, country))
    GROUP BY ALL
),
tests AS (
    SELECT *, {two_proportion_z("buyers_a", "n_a", "buyers_b", "n_b")} AS z,
           {normal_p_value("z")} AS p_value
    FROM counts
)
SELECT *, {_BONFERRONI_P_VALUE} AS p_adjusted FROM tests
"""

ORDERS_PER_VISITOR = f"""
SELECT test_name, arm, count(*) AS visitors, count(*) FILTER (n > 0) AS buyers,
       sum(n)::BIGINT AS orders, avg(n) AS orders_per_visitor, stddev_samp(n) AS orders_stddev
FROM (
    SELECT p.user_id, test_name, arm, count(order_id) AS n
    FROM ({PARTICIPANTS}) p LEFT JOIN ({ORDERS}) o ON o.user_id = p.user_id AND ts >= enrolled_on
    GROUP BY ALL
)
GROUP BY ALL
"""

ORDERS_WITHOUT_ANOMALOUS_USERS = f"""
WITH placed AS ({ORDERS})
FROM placed WHERE user_id NOT IN ({_anomalous_users_sql("placed")})
"""

CUMULATIVE_AB_METRICS = f"""
WITH {_REVENUE_TEST_CTES},
days AS (
    SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS dt
    FROM placed
),
totals AS (
    SELECT g.arm, dt,
           (SELECT count(*) FROM participants p WHERE p.arm = g.arm AND p.enrolled_on <= dt)
               AS visitors,
           count(DISTINCT user_id) AS buyers, count(order_id) AS orders,
           {money("sum(revenue)")} AS revenue
    FROM (FROM days, (VALUES ('A'), ('B')) arms(arm)) g
    LEFT JOIN placed o ON o.arm = g.arm AND ts::DATE <= dt
    GROUP BY g.arm, dt
)
SELECT *, {ratio("revenue", "orders")} AS avg_order FROM totals
"""

DAILY_RELATIVE_LIFT = f"""
SELECT metric, dt, max(value) FILTER (arm = 'A') AS value_a,
       max(value) FILTER (arm = 'B') AS value_b, {ratio("value_b", "value_a")} - 1 AS lift
FROM (
    SELECT arm, dt, revenue::DOUBLE AS revenue, avg_order,
           {ratio("orders", "visitors")} AS orders_per_visitor
    FROM ({CUMULATIVE_AB_METRICS})
) UNPIVOT INCLUDE NULLS (value FOR metric IN (revenue, avg_order, orders_per_visitor))
GROUP BY metric, dt
"""

REVENUE_AB_EVALUATION = f"""
WITH {_REVENUE_TEST_CTES},
observations AS (
    SELECT 'order_value' AS metric, user_id, arm = 'A' AS in_a, revenue::DOUBLE AS value FROM placed
    UNION ALL
    SELECT 'orders_per_visitor', user_id, p.arm = 'A', count(order_id)
    FROM participants p LEFT JOIN placed USING (user_id)
    GROUP BY ALL
),
samples AS (
    SELECT 'raw' AS dataset, * FROM observations
    UNION ALL
    SELECT 'clean', * FROM observations WHERE user_id NOT IN ({_anomalous_users_sql("placed")})
),
sizes AS (
    SELECT dataset, metric, count(*) FILTER (in_a) AS n_a, count(*) FILTER (NOT in_a) AS n_b,
           {ratio("avg(value) FILTER (NOT in_a)", "avg(value) FILTER (in_a)")} - 1 AS lift
    FROM (
        FROM (VALUES ('raw'), ('clean')) datasets(dataset),
             (VALUES ('order_value'), ('orders_per_visitor')) metrics(metric)
    )
    LEFT JOIN samples USING (dataset, metric)
    GROUP BY ALL
),
tests AS (
    SELECT sizes.*, u, u_p_value AS p_value
    FROM sizes LEFT JOIN ({mann_whitney("samples", "dataset, metric")}) USING (dataset, metric)
)
SELECT *, (
    SELECT CASE WHEN p_value < 0.05 THEN if(u < n_a * n_b / 2, 'b_wins', 'a_wins')
                ELSE 'inconclusive' END
    FROM tests
    WHERE dataset = 'clean' AND metric = 'orders_per_visitor'
) AS decision
FROM tests
"""

RECOMMENDER_AB_EVALUATION = f"""
SELECT step, event_type, n_a, n_b, users_a, users_b,
       {ratio(ratio("users_b", "n_b"), ratio("users_a", "n_a"))} - 1 AS lift, z, p_value,
       coalesce(p_value < 0.05 AND users_a > 0 AND 10 * users_b * n_a >= 11 * users_a * n_b, false)
           AS effect_met
FROM ({_funnel_z_tests_sql("recommender", SALES_FUNNEL[1:], "('A-B', ['A'], ['B'])", days=14)})
"""

# ``margin`` is the sum of the standard normal quantiles at 0.975 (significance) and 0.8 (power).
EXPERIMENT_SENSITIVITY = f"""
SELECT step, event_type, n_a, n_b, p AS control_rate,
       if(p + gain <= 1, gain / p, NULL) AS detectable_lift,
       if(q <= 1, ceil(margin ** 2 * (variance + q * (1 - q)) / (0.1 * p) ** 2), NULL)::BIGINT
           AS needed_per_arm,
       coalesce(detectable_lift <= 0.1, false) AS large_enough
FROM (
    SELECT *, {ratio("users_a", "n_a")} AS p, nullif(p * (1 - p), 0) AS variance, 1.1e0 * p AS q,
           1.959963984540054e0 + 0.8416212335729143e0 AS margin,
           1 / margin ** 2 + {ratio("1", "n_b")} AS a, {ratio("2 * p - 1", "n_b")} AS b,
           -variance * {ratio("n_a + n_b", "n_a * n_b")} AS c,
           (sqrt(b * b - 4 * a * c) - b) / (2 * a) AS gain
    FROM ({RECOMMENDER_AB_EVALUATION})
)
"""

FONT_AA_CHECK = f"""
SELECT * EXCLUDE comparison, {_BONFERRONI_P_VALUE} AS p_adjusted,
       coalesce(p_adjusted < 0.05, false) AS controls_differ
FROM ({_funnel_z_tests_sql("fonts", SALES_FUNNEL, "('A1-A2', ['A1'], ['A2'])")})
"""

_FONT_ARM_COMPARISONS = """
('A1-A2', ['A1'], ['A2']), ('A1-B', ['A1'], ['B']), ('A2-B', ['A2'], ['B']),
('A-B', ['A1', 'A2'], ['B'])
"""

FONT_AAB_EVALUATION = f"""
SELECT comparison, step, event_type, n_a AS n_left, n_b AS n_right, users_a AS users_left,
       users_b AS users_right, z, p_value, {_BONFERRONI_P_VALUE} AS p_adjusted,
       coalesce(p_adjusted < 0.05, false) AS significant
FROM ({_funnel_z_tests_sql("fonts", SALES_FUNNEL, _FONT_ARM_COMPARISONS)})
"""

_INTERIM_ANALYSIS_CTES = f"""
outcomes AS (
    SELECT p.user_id, test_name, arm = 'B' AS in_b, enrolled_on + 13 AS completed,
           count(order_id) AS orders
    FROM ({PARTICIPANTS}) p
    LEFT JOIN ({ORDERS}) o
        ON o.user_id = p.user_id AND ts::DATE BETWEEN enrolled_on AND enrolled_on + 13
    GROUP BY ALL
), looks AS (
    SELECT test_name, dt, count(*) FILTER (NOT in_b) AS n_a, count(*) FILTER (in_b) AS n_b,
           avg(orders) FILTER (NOT in_b) AS mean_a, avg(orders) FILTER (in_b) AS mean_b,
           var_samp(orders) FILTER (NOT in_b) / n_a + var_samp(orders) FILTER (in_b) / n_b AS v,
           mean_b - mean_a AS d
    FROM (SELECT DISTINCT test_name, completed AS dt FROM outcomes) JOIN outcomes USING (test_name)
    WHERE completed <= dt AND dt < DATE '2024-04-01'
    GROUP BY test_name, dt
)
"""

EXPERIMENT_STOPPING_MONITOR = f"""
WITH {_INTERIM_ANALYSIS_CTES}, tested AS (
    SELECT *, least(1, min(if(v = 0 OR least(n_a, n_b) < 30, 1,
                              sqrt((v + 0.01) / v) * exp(-0.01 * d * d / (2 * v * (v + 0.01)))))
                       OVER (PARTITION BY test_name ORDER BY dt)) AS p
    FROM looks
)
SELECT test_name, dt, n_a, n_b, mean_a, mean_b, if(p < 1e-12, 0, p) AS p_value,
       CASE WHEN p >= 0.05 THEN 'continue'
            WHEN arg_min(d, dt) FILTER (p < 0.05) OVER (PARTITION BY test_name) > 0 THEN 'b_wins'
            ELSE 'a_wins' END AS decision
FROM tested
"""

EXPERIMENT_EFFECT_BOUNDS = f"""
WITH {_INTERIM_ANALYSIS_CTES}, bounded AS (
    SELECT *, if(v > 0 AND least(n_a, n_b) >= 30, v, NULL) AS trusted,
           sqrt(2 * trusted * (v + 0.01) / 0.01 * ln(20 * sqrt((v + 0.01) / trusted))) AS reach,
           CASE WHEN d > reach THEN 'b_wins' WHEN d < -reach THEN 'a_wins'
                WHEN abs(d) + reach < 0.05 THEN 'no_difference' END AS finding
    FROM looks
)
SELECT test_name, dt, n_a, n_b, d AS difference, d - reach AS ci_low, d + reach AS ci_high,
       coalesce(first_value(finding IGNORE NULLS) OVER (PARTITION BY test_name ORDER BY dt),
                'continue') AS decision
FROM bounded
"""


def _residualize_sql(table: str, covariate: str, target_cols: tuple[str, ...]) -> str:
    """Build SQL that residualizes ``target_cols`` on ``covariate`` by within-group regression."""
    sum_squares = "sum(gap * gap) OVER test"
    has_variance = f"{sum_squares} > 1e-9 * sum({covariate}_spread) OVER test"
    residuals = ", ".join(
        f"{name} - {covariate} * if({has_variance}, sum(gap * {name}) OVER test / {sum_squares}, 0) AS {name}"
        for name in target_cols
    )
    return f"""
    SELECT * EXCLUDE (gap) REPLACE ({residuals})
    FROM (
        SELECT *, {covariate} - avg({covariate}) OVER (PARTITION BY test_name, metric, in_b) AS gap
        FROM {table}
    )
    WINDOW test AS (PARTITION BY test_name, metric)
    """


EXPERIMENT_ADJUSTED_EFFECTS = f"""
WITH acts AS (
    SELECT user_id, ts, 'orders' AS kind, 1::DECIMAL(18, 2) AS amount FROM ({ORDERS})
    UNION ALL SELECT user_id, ts, 'revenue', revenue FROM ({ORDERS})
    UNION ALL SELECT user_id, ts, 'visits', 1 FROM (SELECT DISTINCT * FROM visits)
), users AS (
    SELECT p.user_id, test_name, metric, arm = 'B' AS in_b,
           sum(if(kind = 'orders' AND ts < enrolled_on, amount, 0))::DOUBLE AS bought,
           sum(if(kind = 'revenue' AND ts < enrolled_on, amount, 0))::DOUBLE AS paid,
           sum(if(kind = 'visits' AND ts < enrolled_on, amount, 0))::DOUBLE AS came,
           sum(if(kind = metric AND ts >= enrolled_on, amount, 0))::DOUBLE AS raw
    FROM (SELECT *, unnest(['orders', 'revenue', 'visits']) AS metric FROM ({PARTICIPANTS})) p
    LEFT JOIN acts a
        ON a.user_id = p.user_id AND ts::DATE BETWEEN enrolled_on - 28 AND enrolled_on + 13
    WHERE enrolled_on + 13 < DATE '2024-04-01'
    GROUP BY ALL
), whole AS (
    SELECT *, raw AS outcome, nullif(var_pop(bought) OVER side, 0) AS bought_spread,
           nullif(var_pop(paid) OVER side, 0) AS paid_spread,
           nullif(var_pop(came) OVER side, 0) AS came_spread
    FROM users
    WINDOW side AS (PARTITION BY test_name, metric, in_b)
), less_orders AS ({_residualize_sql("whole", "bought", ("paid", "came", "outcome"))}),
less_revenue AS ({_residualize_sql("less_orders", "paid", ("came", "outcome"))}),
less_visits AS ({_residualize_sql("less_revenue", "came", ("outcome",))}),
compared AS (
    SELECT test_name, metric, count(*) FILTER (NOT in_b) AS n_a, count(*) FILTER (in_b) AS n_b,
           avg(raw) FILTER (in_b) - avg(raw) FILTER (NOT in_b) AS raw_difference,
           avg(outcome) FILTER (in_b) - avg(outcome) FILTER (NOT in_b) AS difference,
           var_samp(raw) FILTER (NOT in_b) / n_a + var_samp(raw) FILTER (in_b) / n_b AS raw_v,
           var_samp(outcome) FILTER (NOT in_b) / n_a + var_samp(outcome) FILTER (in_b) / n_b AS v,
           sqrt(if(v <= 1e-9 * raw_v, 0, v)) AS se, {ratio("difference", "se")} AS z
    FROM less_visits
    GROUP BY test_name, metric
)
SELECT test_name, metric, n_a, n_b, raw_difference, difference,
       difference - 1.959963984540054 * se AS ci_low,
       difference + 1.959963984540054 * se AS ci_high,
       {normal_p_value("z")} AS p_value, 1 - {ratio("se * se", "raw_v")} AS variance_reduction
FROM compared
"""
