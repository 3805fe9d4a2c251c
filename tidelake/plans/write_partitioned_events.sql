-- Every event outside March 2024, plus only the March page_view events.
SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM web_events
WHERE CAST(timezone('UTC', event_ts) AS DATE) NOT BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
   OR event_name = 'page_view'
