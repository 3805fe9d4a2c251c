-- The snapshot of every daily run of 2024, counting from 2020-01-01.
WITH days AS (
  SELECT CAST(d AS DATE) AS run_date
  FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
)
SELECT r.run_date, e.event_name, count(DISTINCT e.event_id) AS total_events
FROM days r JOIN web_events e
  ON CAST(timezone('UTC', e.event_ts) AS DATE) BETWEEN DATE '2020-01-01' AND r.run_date
GROUP BY 1, 2
