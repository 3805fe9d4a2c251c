-- Stamped report rows read back by position from the staged CSV.
SELECT rows[i].dimension_values[1].value AS event_name,
       TRY_CAST(rows[i].metric_values[1].value AS BIGINT) AS total_events,
       '2024-06-30 12:00:00' AS sync_date
FROM report_responses, range(1, len(rows) + 1) t(i)
