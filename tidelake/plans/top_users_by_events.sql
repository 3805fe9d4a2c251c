-- The ten users with most distinct events and their share of all distinct events.
WITH per_user AS (
  SELECT user_pseudo_id, count(DISTINCT event_id) AS total_events
  FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY total_events DESC, user_pseudo_id) AS INTEGER) AS rank,
         user_pseudo_id, total_events
  FROM per_user
)
SELECT rank, user_pseudo_id, total_events,
       total_events / (SELECT count(DISTINCT event_id) FROM web_events) AS share
FROM ranked WHERE rank <= 10
