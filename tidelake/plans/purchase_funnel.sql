-- Users per property that reach each step of the purchase funnel, in order.
WITH e AS (
  SELECT * FROM web_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts,
    property_id NULLS FIRST, event_name NULLS FIRST, event_ts NULLS FIRST,
    user_pseudo_id NULLS FIRST, session_id NULLS FIRST, page_location NULLS FIRST,
    engagement_ms NULLS FIRST, event_value NULLS FIRST, params NULLS FIRST) = 1
), u AS (
  SELECT * FROM e WHERE user_pseudo_id IS NOT NULL
), s1 AS (
  SELECT property_id, user_pseudo_id, min(event_ts) AS ts FROM u WHERE event_name = 'view_item' GROUP BY 1, 2
), s2 AS (
  SELECT u.property_id, u.user_pseudo_id, min(event_ts) AS ts FROM u JOIN s1 USING (property_id, user_pseudo_id)
  WHERE event_name = 'add_to_cart' AND event_ts >= s1.ts GROUP BY 1, 2
), s3 AS (
  SELECT u.property_id, u.user_pseudo_id, min(event_ts) AS ts FROM u JOIN s2 USING (property_id, user_pseudo_id)
  WHERE event_name = 'begin_checkout' AND event_ts >= s2.ts GROUP BY 1, 2
), s4 AS (
  SELECT u.property_id, u.user_pseudo_id, min(event_ts) AS ts FROM u JOIN s3 USING (property_id, user_pseudo_id)
  WHERE event_name = 'purchase' AND event_ts >= s3.ts GROUP BY 1, 2
), r AS (
  SELECT property_id, 1 AS step FROM s1 UNION ALL SELECT property_id, 2 FROM s2
  UNION ALL SELECT property_id, 3 FROM s3 UNION ALL SELECT property_id, 4 FROM s4
), g AS (
  SELECT p.property_id, s.step, s.event_name, (SELECT count(*) FROM r WHERE r.property_id = p.property_id AND r.step = s.step) AS users
  FROM (SELECT DISTINCT property_id FROM e) p
  CROSS JOIN (VALUES (1, 'view_item'), (2, 'add_to_cart'), (3, 'begin_checkout'), (4, 'purchase')) s(step, event_name)
)
SELECT property_id, step, event_name, users,
       users / nullif(max(users) FILTER (step = 1) OVER (PARTITION BY property_id), 0) AS share
FROM g
