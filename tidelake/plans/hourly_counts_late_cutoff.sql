-- Events per UTC hour, on time unless received over two hours after the hour ended.
WITH first AS (
  SELECT * FROM (
    SELECT event_id, event_ts, received_ts,
           row_number() OVER (PARTITION BY event_id ORDER BY received_ts, event_ts) AS rn
    FROM web_events) WHERE rn = 1
)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_ts))) AS window_start,
       count(*) FILTER (WHERE received_ts <= timezone('UTC', date_trunc('hour', timezone('UTC', event_ts))) + INTERVAL 3 HOUR) AS on_time,
       count(*) FILTER (WHERE received_ts > timezone('UTC', date_trunc('hour', timezone('UTC', event_ts))) + INTERVAL 3 HOUR) AS late
FROM first GROUP BY 1
