-- Responses, body bytes and loadable responses per UTC day, endpoint and status.
WITH d AS (
  SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM user_responses
), r AS (
  SELECT *, (status_code = 200 AND doc IS NOT NULL AND json_type(doc) = 'OBJECT'
      AND json_type(doc, '$.results') = 'ARRAY' AND json_array_length(doc, '$.results') > 0
      AND json_extract_string(doc, '$.results[0].name.first') IS NOT NULL
      AND json_extract_string(doc, '$.results[0].name.last') IS NOT NULL
      AND json_extract_string(doc, '$.results[0].location.country') IS NOT NULL
      AND json_extract_string(doc, '$.results[0].login.username') IS NOT NULL
      AND json_extract_string(doc, '$.results[0].login.password') IS NOT NULL
      AND json_extract_string(doc, '$.results[0].email') IS NOT NULL) AS ok
  FROM d
)
SELECT CAST(timezone('UTC', requested_ts) AS DATE) AS request_date, endpoint, status_code,
       count(*) AS responses, sum(octet_length(encode(body))) AS body_bytes,
       count(*) FILTER (WHERE ok) AS valid
FROM r GROUP BY 1, 2, 3
