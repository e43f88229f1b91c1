"""DuckDB reference queries that compute exact results for the ``product`` plans."""

from tallywell.plans.product import SALES_FUNNEL
from tallywell.plans.shared_sql import ORDERS, money, numbered_steps, ratio

ACTIVE_USERS = """
SELECT grain, date_trunc(grain, ts)::DATE AS period_start, count(DISTINCT user_id) AS active_users
FROM visits, (VALUES ('day'), ('week'), ('month')) grains(grain)
GROUP BY ALL
"""

BUSINESS_KPIS = f"""
WITH weeks AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, count(DISTINCT visitor) AS active_users,
           count(DISTINCT user_id) AS payers, count(order_id) AS orders,
           {money("sum(revenue)")} AS revenue
    FROM (SELECT ts, user_id AS visitor FROM visits UNION ALL BY NAME {ORDERS})
    GROUP BY ALL
)
SELECT *, {ratio("revenue", "orders")} AS avg_order,
       {ratio("revenue", "active_users")} AS revenue_per_user,
       {ratio("revenue", "payers")} AS revenue_per_payer
FROM weeks
"""

EVENT_FREQUENCY = f"""
SELECT event_type, count(DISTINCT event_id) AS events, count(DISTINCT user_id) AS users,
       {ratio("users", "SELECT count(DISTINCT user_id) FROM app_log")} AS user_share
FROM app_log
GROUP BY event_type
"""

FUNNEL_ANY_ORDER = f"""
WITH counts AS (
    SELECT platform, step, event_type, count(*) FILTER (list_has_all(done, required)) AS users
    FROM (
        SELECT platform, user_id, list(event_type) AS done
        FROM app_log
        WHERE user_id IS NOT NULL
        GROUP BY ALL
    ), ({numbered_steps(SALES_FUNNEL)})
    GROUP BY ALL
)
SELECT *, {ratio("users", "lag(users) OVER funnel")} AS from_previous,
       {ratio("users", "first(users) OVER funnel")} AS from_first
FROM counts
WINDOW funnel AS (PARTITION BY platform ORDER BY step)
"""

FUNNEL_ORDERED = f"""
WITH RECURSIVE steps AS ({numbered_steps(SALES_FUNNEL)}),
reached AS (
    SELECT user_id, step, min(ts) AS ts, NULL::DOUBLE AS waited
    FROM app_log JOIN steps USING (event_type)
    WHERE user_id IS NOT NULL AND step = 1
    GROUP BY ALL
    UNION ALL
    SELECT r.user_id, s.step, min(e.ts), (epoch_us(min(e.ts)) - epoch_us(r.ts)) / 1e6
    FROM reached r
    JOIN steps s ON s.step = r.step + 1
    JOIN app_log e ON e.user_id = r.user_id AND e.event_type = s.event_type AND e.ts > r.ts
    GROUP BY r.user_id, s.step, r.ts
),
counts AS (
    SELECT step, event_type, count(user_id) AS users, avg(waited) AS mean_seconds
    FROM steps LEFT JOIN reached USING (step)
    GROUP BY ALL
)
SELECT step, event_type, users, {ratio("users", "lag(users) OVER funnel")} AS from_previous,
       {ratio("users", "first(users) OVER funnel")} AS from_first, mean_seconds
FROM counts
WINDOW funnel AS (ORDER BY step)
"""

POST_ACTIVITY_REPORT = """
WITH dated AS (
    SELECT event_id, user_id, date_trunc('month', ts)::DATE AS month_start,
           date_trunc('month', min(ts) OVER (PARTITION BY user_id))::DATE AS debut
    FROM app_log
    WHERE event_type = 'post' AND user_id IS NOT NULL
),
months AS (
    SELECT month_start, count(DISTINCT event_id) AS posts, count(DISTINCT user_id) AS authors,
           count(DISTINCT user_id) FILTER (debut = month_start) AS new_authors
    FROM dated
    GROUP BY ALL
)
SELECT m.*, m.posts / m.authors AS posts_per_author, m.posts / earlier.posts - 1 AS posts_growth
FROM months m LEFT JOIN months earlier ON earlier.month_start + INTERVAL 1 MONTH = m.month_start
"""

# Exact counts that ``active_users_approx`` estimates.
EXACT_ROLLING_USERS = """
SELECT dt, count(DISTINCT user_id) FILTER (day = dt) AS dau,
       count(DISTINCT user_id) FILTER (day > dt - 7) AS wau, count(DISTINCT user_id) AS mau
FROM (SELECT DISTINCT ts::DATE AS dt FROM visits)
JOIN (SELECT DISTINCT ts::DATE AS day, user_id FROM visits) ON day BETWEEN dt - 29 AND dt
GROUP BY dt
"""

_SIGNED_IN_EVENTS = """
FROM (FROM app_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)
WHERE user_id IS NOT NULL
"""

_USER_EVENT_WINDOW = "PARTITION BY user_id ORDER BY ts, event_id"

EVENT_TRANSITIONS = f"""
SELECT event_type, if(wait <= 1800, later_type, NULL) AS next_event, count(*) AS transitions,
       count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY event_type) AS share,
       median(wait) FILTER (wait <= 1800) AS median_seconds
FROM (
    SELECT *, lead(event_type) OVER ({_USER_EVENT_WINDOW}) AS later_type,
           (epoch_us(lead(ts) OVER ({_USER_EVENT_WINDOW})) - epoch_us(ts)) / 1e6 AS wait
    FROM ({_SIGNED_IN_EVENTS} AND event_type IS NOT NULL)
)
GROUP BY event_type, next_event
"""

APP_SESSION_STUDY = f"""
WITH pauses AS (
    SELECT *, coalesce(ts > lag(ts) OVER ({_USER_EVENT_WINDOW}) + INTERVAL 30 MINUTE, true) AS opens
    FROM ({_SIGNED_IN_EVENTS})
),
sessions AS (
    SELECT user_id, session_no, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
           list(event_type ORDER BY ts, event_id) AS path
    FROM (SELECT *, (sum(opens::INT) OVER ({_USER_EVENT_WINDOW}))::BIGINT AS session_no FROM pauses)
    GROUP BY ALL
)
SELECT * EXCLUDE (path), path[1] AS entry_event, path[-1] AS exit_event,
       (SELECT count(*)::INT FROM ({numbered_steps(SALES_FUNNEL)})
        WHERE list_has_all(path, required)) AS funnel_depth
FROM sessions
"""

ORDER_LOG_RECONCILIATION = f"""
WITH paid AS ({ORDERS}), logged AS (
    FROM (FROM app_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)
    WHERE event_type = 'purchase'
), matches AS (
    SELECT order_id, event_id, abs(epoch_us(o.ts) - epoch_us(e.ts)) AS gap
    FROM paid o JOIN logged e USING (user_id)
    WHERE gap <= 1800000000
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY gap, event_id) = 1
        AND row_number() OVER (PARTITION BY event_id ORDER BY gap, order_id) = 1
)
SELECT o.order_id, e.event_id, coalesce(o.user_id, e.user_id) AS user_id, o.ts AS order_ts,
       e.ts AS event_ts, revenue,
       CASE WHEN gap IS NOT NULL THEN 'matched' WHEN e.ts IS NULL THEN 'not_logged'
            ELSE 'no_order' END AS status
FROM paid o LEFT JOIN matches m USING (order_id) FULL JOIN logged e ON e.event_id = m.event_id
"""
