-- Six fields of results[0] for status-200 responses with a JSON object and results.
WITH d AS (
  SELECT request_id, CAST(body AS JSON) AS doc
  FROM user_responses
  WHERE status_code = 200 AND json_valid(body)
)
SELECT request_id,
  json_extract_string(doc, '$.results[0].name.first') AS firstname,
  json_extract_string(doc, '$.results[0].name.last') AS lastname,
  json_extract_string(doc, '$.results[0].location.country') AS country,
  json_extract_string(doc, '$.results[0].login.username') AS username,
  json_extract_string(doc, '$.results[0].login.password') AS password,
  json_extract_string(doc, '$.results[0].email') AS email
FROM d
WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.results') = 'ARRAY'
  AND json_array_length(doc, '$.results') > 0
