-- Purchases, refunds and revenue per property and day of the property's own time zone.
WITH e AS (
  SELECT * FROM web_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts,
    property_id NULLS FIRST, event_name NULLS FIRST, event_ts NULLS FIRST,
    user_pseudo_id NULLS FIRST, session_id NULLS FIRST, page_location NULLS FIRST,
    engagement_ms NULLS FIRST, event_value NULLS FIRST, params NULLS FIRST) = 1
)
SELECT e.property_id, CAST(timezone(coalesce(z.name, 'UTC'), e.event_ts) AS DATE) AS local_date, p.currency,
       count(*) FILTER (event_value >= 0) AS purchases, count(*) FILTER (event_value < 0) AS refunds, sum(event_value) AS revenue
FROM e LEFT JOIN properties p USING (property_id) LEFT JOIN pg_timezone_names() z ON z.name = p.time_zone
WHERE event_name = 'purchase' AND event_value IS NOT NULL
GROUP BY 1, 2, 3
