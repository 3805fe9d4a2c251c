-- Does each status-200 body parse, and how long is its results array.
SELECT request_id, json_valid(body) AS is_json,
  CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON), '$.results') = 'ARRAY'
       THEN CAST(json_array_length(CAST(body AS JSON), '$.results') AS INTEGER) END AS results_count
FROM user_responses WHERE status_code = 200
