-- Deliveries with UTC event date in 2024-03-01 .. 2024-03-31, rows unchanged.
SELECT *
FROM web_events
WHERE CAST(timezone('UTC', event_ts) AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
