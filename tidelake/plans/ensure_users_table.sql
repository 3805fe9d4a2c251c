-- The users table after loading every valid response once.
WITH d AS (
  SELECT request_id, requested_ts, CAST(body AS JSON) AS doc
  FROM user_responses WHERE status_code = 200 AND json_valid(body)
), f AS (
  SELECT request_id, requested_ts,
    json_extract_string(doc, '$.results[0].name.first') AS firstname,
    json_extract_string(doc, '$.results[0].name.last') AS lastname,
    json_extract_string(doc, '$.results[0].location.country') AS country,
    json_extract_string(doc, '$.results[0].login.username') AS username,
    json_extract_string(doc, '$.results[0].login.password') AS password,
    json_extract_string(doc, '$.results[0].email') AS email
  FROM d
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.results') = 'ARRAY'
    AND json_array_length(doc, '$.results') > 0
), v AS (
  SELECT * FROM f
  WHERE firstname IS NOT NULL AND lastname IS NOT NULL AND country IS NOT NULL
    AND username IS NOT NULL AND password IS NOT NULL AND email IS NOT NULL
)
SELECT firstname, lastname, country, username, password, email FROM v
