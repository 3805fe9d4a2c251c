-- One row per event id: the earliest received delivery (ties by the other columns).
SELECT event_id, property_id, event_name, event_ts, received_ts, user_pseudo_id, session_id,
       page_location, engagement_ms, event_value, params, deliveries
FROM (
  SELECT *, count(*) OVER (PARTITION BY event_id) AS deliveries,
         row_number() OVER (PARTITION BY event_id ORDER BY received_ts,
           property_id NULLS FIRST, event_name NULLS FIRST, event_ts NULLS FIRST,
           user_pseudo_id NULLS FIRST, session_id NULLS FIRST, page_location NULLS FIRST,
           engagement_ms NULLS FIRST, event_value NULLS FIRST, params NULLS FIRST) AS rn
  FROM web_events
) WHERE rn = 1
