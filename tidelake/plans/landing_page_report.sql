-- Sessions per property and page that opened them, with what followed.
WITH e AS (
  SELECT * FROM web_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts,
    property_id NULLS FIRST, event_name NULLS FIRST, event_ts NULLS FIRST,
    user_pseudo_id NULLS FIRST, session_id NULLS FIRST, page_location NULLS FIRST,
    engagement_ms NULLS FIRST, event_value NULLS FIRST, params NULLS FIRST) = 1
), f AS (
  SELECT *, CASE WHEN event_ts <= lag(event_ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM e WHERE user_pseudo_id IS NOT NULL
  WINDOW w AS (PARTITION BY property_id, user_pseudo_id ORDER BY event_ts, event_id)
), n AS (
  SELECT *, sum(begins) OVER (PARTITION BY property_id, user_pseudo_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS no FROM f
), s AS (
  SELECT property_id, arg_min(regexp_extract(page_location, '^[^?#]*'), (event_ts, event_id)) FILTER (page_location IS NOT NULL) AS landing_page,
         count(*) AS events, sum(coalesce(engagement_ms, 0)) AS ms, count(*) FILTER (event_name = 'purchase') AS purchases,
         coalesce(sum(event_value) FILTER (event_name = 'purchase'), 0) AS revenue
  FROM n GROUP BY property_id, user_pseudo_id, no
)
SELECT property_id, landing_page, count(*) AS sessions, count(*) FILTER (events = 1) AS bounces, sum(ms) / 1000 AS engagement_s,
       sum(purchases) AS purchases, sum(revenue) AS revenue
FROM s GROUP BY 1, 2
