-- Growth per name between consecutive month-end snapshots of 2024.
WITH runs AS (
  SELECT CAST(m AS DATE) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS run_date
  FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)
), snaps AS (
  SELECT strftime(CAST(r.run_date AS DATE), '%Y-%m-%d') || ' 12:00:00' AS sync_date,
         e.event_name, count(DISTINCT e.event_id) AS total_events
  FROM runs r JOIN web_events e
    ON CAST(timezone('UTC', e.event_ts) AS DATE) BETWEEN DATE '2020-01-01' AND CAST(r.run_date AS DATE)
  GROUP BY 1, 2
), stamps AS (
  SELECT sync_date, lag(sync_date) OVER (ORDER BY sync_date) AS prev_sync
  FROM (SELECT DISTINCT sync_date FROM snaps)
)
SELECT s.sync_date, s.event_name, s.total_events,
       coalesce(p.total_events, 0) AS previous_total,
       s.total_events - coalesce(p.total_events, 0) AS delta
FROM snaps s JOIN stamps t ON s.sync_date = t.sync_date
LEFT JOIN snaps p ON p.sync_date = t.prev_sync AND p.event_name IS NOT DISTINCT FROM s.event_name
