-- Username of results[0] and the results length, for responses with results.
WITH d AS (
  SELECT request_id, CAST(body AS JSON) AS doc
  FROM user_responses WHERE status_code = 200 AND json_valid(body)
)
SELECT request_id, CAST(json_array_length(doc, '$.results') AS INTEGER) AS results_count,
       json_extract_string(doc, '$.results[0].login.username') AS username
FROM d
WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.results') = 'ARRAY'
  AND json_array_length(doc, '$.results') > 0
