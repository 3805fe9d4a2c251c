-- Nulls and empty strings per required user column of the flattened responses.
WITH d AS (
  SELECT CAST(body AS JSON) AS doc
  FROM user_responses WHERE status_code = 200 AND json_valid(body)
), f AS (
  SELECT json_extract_string(doc, '$.results[0].name.first') AS firstname,
    json_extract_string(doc, '$.results[0].name.last') AS lastname,
    json_extract_string(doc, '$.results[0].location.country') AS country,
    json_extract_string(doc, '$.results[0].login.username') AS username,
    json_extract_string(doc, '$.results[0].login.password') AS password,
    json_extract_string(doc, '$.results[0].email') AS email
  FROM d
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.results') = 'ARRAY'
    AND json_array_length(doc, '$.results') > 0
)
SELECT 'firstname' AS column_name, count(*) AS rows, count(*) FILTER (WHERE firstname IS NULL) AS null_count,
       count(*) FILTER (WHERE firstname = '') AS empty_count FROM f
UNION ALL
SELECT 'lastname' AS column_name, count(*) AS rows, count(*) FILTER (WHERE lastname IS NULL) AS null_count,
       count(*) FILTER (WHERE lastname = '') AS empty_count FROM f
UNION ALL
SELECT 'country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE country IS NULL) AS null_count,
       count(*) FILTER (WHERE country = '') AS empty_count FROM f
UNION ALL
SELECT 'username' AS column_name, count(*) AS rows, count(*) FILTER (WHERE username IS NULL) AS null_count,
       count(*) FILTER (WHERE username = '') AS empty_count FROM f
UNION ALL
SELECT 'password' AS column_name, count(*) AS rows, count(*) FILTER (WHERE password IS NULL) AS null_count,
       count(*) FILTER (WHERE password = '') AS empty_count FROM f
UNION ALL
SELECT 'email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE email IS NULL) AS null_count,
       count(*) FILTER (WHERE email = '') AS empty_count FROM f
