-- First broken rule per logged user response, or 'ok'.
WITH d AS (
  SELECT request_id, status_code, body,
         CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
  FROM user_responses
)
SELECT request_id,
  CASE
    WHEN status_code <> 200 THEN 'http_error'
    WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'malformed'
    WHEN coalesce(json_type(doc, '$.results'), '') <> 'ARRAY' OR json_array_length(doc, '$.results') = 0 THEN 'no_results'
    WHEN json_extract_string(doc, '$.results[0].name.first') IS NULL
      OR json_extract_string(doc, '$.results[0].name.last') IS NULL
      OR json_extract_string(doc, '$.results[0].location.country') IS NULL
      OR json_extract_string(doc, '$.results[0].login.username') IS NULL
      OR json_extract_string(doc, '$.results[0].login.password') IS NULL
      OR json_extract_string(doc, '$.results[0].email') IS NULL THEN 'missing_field'
    ELSE 'ok'
  END AS reason
FROM d
