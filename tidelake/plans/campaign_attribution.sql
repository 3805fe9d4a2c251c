-- Purchases per campaign that last brought the buyer to a page within 30 days.
WITH e AS (
  SELECT * FROM web_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts,
    property_id NULLS FIRST, event_name NULLS FIRST, event_ts NULLS FIRST,
    user_pseudo_id NULLS FIRST, session_id NULLS FIRST, page_location NULLS FIRST,
    engagement_ms NULLS FIRST, event_value NULLS FIRST, params NULLS FIRST) = 1
), q AS (
  SELECT *, split_part(page_location, '#', 1) AS page FROM e
), c AS (
  SELECT *, nullif(substr(list_filter(string_split(substr(page, strpos(page, '?') + 1), '&'),
                                      lambda x: starts_with(x, 'utm_campaign='))[1], 14), '') AS found
  FROM q
), t AS (
  SELECT user_pseudo_id, event_ts, event_id, found AS campaign FROM c
  WHERE contains(page, '?') AND found IS NOT NULL AND user_pseudo_id IS NOT NULL
), p AS (
  SELECT p.event_id, any_value(p.event_value) AS value, max_by(t.campaign, (t.event_ts, t.event_id)) AS campaign
  FROM e p LEFT JOIN t ON t.user_pseudo_id = p.user_pseudo_id
    AND t.event_ts BETWEEN p.event_ts - INTERVAL 30 DAY AND p.event_ts
  WHERE p.event_name = 'purchase' GROUP BY p.event_id
)
SELECT campaign, count(*) AS purchases, sum(coalesce(value, 0)) AS revenue FROM p GROUP BY campaign
