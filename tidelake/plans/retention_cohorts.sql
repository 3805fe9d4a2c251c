-- Users per week of first appearance who are active again in each week after it.
WITH e AS (
  SELECT * FROM web_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts,
    property_id NULLS FIRST, event_name NULLS FIRST, event_ts NULLS FIRST,
    user_pseudo_id NULLS FIRST, session_id NULLS FIRST, page_location NULLS FIRST,
    engagement_ms NULLS FIRST, event_value NULLS FIRST, params NULLS FIRST) = 1
), a AS (
  SELECT DISTINCT user_pseudo_id, CAST(date_trunc('week', event_ts) AS DATE) AS week FROM e WHERE user_pseudo_id IS NOT NULL
), c AS (
  SELECT *, min(week) OVER (PARTITION BY user_pseudo_id) AS cohort_week FROM a
)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_after, count(*) AS users,
       (SELECT count(DISTINCT user_pseudo_id) FROM c o WHERE o.cohort_week = c.cohort_week) AS cohort_users
FROM c GROUP BY 1, 2
