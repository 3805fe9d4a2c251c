-- The report of a run at 2024-06-30 12:00:00 UTC counting from 2020-01-01.
SELECT event_name, count(DISTINCT event_id) AS total_events, '2024-06-30 12:00:00' AS sync_date
FROM web_events
WHERE CAST(timezone('UTC', event_ts) AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2024-06-30'
GROUP BY event_name
