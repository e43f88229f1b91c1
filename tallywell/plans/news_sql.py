"""DuckDB reference queries that compute exact results for the ``news`` plans."""

DASHBOARD_CUBE = """
SELECT week_start, grouping(topic, source_topic, age_segment)::INT AS rolled_up,
       topic, source_topic, age_segment,
       count(DISTINCT event_id) AS interactions, count(DISTINCT reader_id) AS readers
FROM (SELECT *, date_trunc('week', ts)::DATE AS week_start FROM card_events)
GROUP BY week_start, CUBE (topic, source_topic, age_segment)
"""

NEWS_DASHBOARD_EXTRACT = """
SELECT *, interactions / sum(interactions) OVER (PARTITION BY event_date) AS day_share
FROM (
    SELECT ts::DATE AS event_date, topic, source_topic, age_segment,
           count(DISTINCT event_id) AS interactions, count(DISTINCT reader_id) AS readers
    FROM card_events
    GROUP BY ALL
)
"""

# Exact counts that ``dashboard_reach_approx`` estimates.
EXACT_REACH = """
SELECT grain, date_trunc(grain, ts)::DATE AS period_start, topic,
       count(DISTINCT event_id) AS interactions, count(DISTINCT reader_id) AS readers
FROM card_events, (VALUES ('day'), ('week'), ('month')) grains(grain)
GROUP BY ALL
"""

CARD_ENGAGEMENT_REPORT = """
SELECT *, clicks / nullif(shows, 0) AS click_rate, reads / nullif(clicks, 0) AS read_rate,
       rank() OVER (PARTITION BY week_start, topic ORDER BY engaged_readers DESC) AS topic_rank
FROM (
    SELECT date_trunc('week', ts)::DATE AS week_start, topic, card_id,
           count(*) FILTER (event_type = 'show') AS shows,
           count(*) FILTER (event_type = 'click') AS clicks,
           count(*) FILTER (event_type = 'read') AS reads,
           count(DISTINCT reader_id) FILTER (event_type IN ('click', 'read')) AS engaged_readers
    FROM (SELECT DISTINCT * FROM card_events)
    GROUP BY ALL
)
"""
