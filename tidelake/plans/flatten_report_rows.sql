-- One row per stored report row: position, first dimension value, first metric as integer.
SELECT response_id, CAST(i AS INTEGER) AS row_pos,
       rows[i].dimension_values[1].value AS event_name,
       TRY_CAST(rows[i].metric_values[1].value AS BIGINT) AS total_events
FROM report_responses, range(1, len(rows) + 1) t(i)
