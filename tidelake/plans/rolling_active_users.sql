-- Distinct users per property on each day, within 7 and within 28 days.
WITH e AS (
  SELECT * FROM web_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts,
    property_id NULLS FIRST, event_name NULLS FIRST, event_ts NULLS FIRST,
    user_pseudo_id NULLS FIRST, session_id NULLS FIRST, page_location NULLS FIRST,
    engagement_ms NULLS FIRST, event_value NULLS FIRST, params NULLS FIRST) = 1
), a AS (
  SELECT DISTINCT property_id, user_pseudo_id, CAST(event_ts AS DATE) AS day FROM e WHERE user_pseudo_id IS NOT NULL
), d AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS event_date FROM a
)
SELECT property_id, event_date, count(DISTINCT user_pseudo_id) FILTER (day = event_date) AS users_1,
       count(DISTINCT user_pseudo_id) FILTER (day > event_date - 7) AS users_7, count(DISTINCT user_pseudo_id) AS users_28
FROM d JOIN a ON day BETWEEN event_date - 27 AND event_date
GROUP BY 1, 2
