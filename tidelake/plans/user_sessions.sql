-- Sessions per user, split by gaps over 30 minutes, after keeping each event's first delivery.
WITH first AS (
  SELECT * FROM (
    SELECT event_id, event_ts, user_pseudo_id,
           row_number() OVER (PARTITION BY event_id ORDER BY received_ts, event_ts, user_pseudo_id NULLS FIRST) AS rn
    FROM web_events) WHERE rn = 1 AND user_pseudo_id IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts > lag(event_ts) OVER w + INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS s
  FROM first WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY event_ts, event_id)
), numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY user_pseudo_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS session_no
  FROM flagged
)
SELECT user_pseudo_id, CAST(session_no AS INTEGER) AS session_no, min(event_ts) AS session_start,
       max(event_ts) AS session_end, count(*) AS events
FROM numbered GROUP BY 1, 2
