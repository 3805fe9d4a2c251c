-- The latest of the month-end snapshots of 2024: the year-end run.
SELECT event_name, count(DISTINCT event_id) AS total_events, '2024-12-31 12:00:00' AS sync_date
FROM web_events
WHERE CAST(timezone('UTC', event_ts) AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
GROUP BY event_name
