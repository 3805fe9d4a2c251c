-- Distinct events and distinct non-null users per UTC event day and name.
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date, event_name,
       count(DISTINCT event_id) AS total_events, count(DISTINCT user_pseudo_id) AS users
FROM web_events
GROUP BY 1, 2
