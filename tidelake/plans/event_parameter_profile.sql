-- Parameters per event name and type of value. Repeated keys of one object are not handled here.
WITH e AS (
  SELECT * FROM web_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts,
    property_id NULLS FIRST, event_name NULLS FIRST, event_ts NULLS FIRST,
    user_pseudo_id NULLS FIRST, session_id NULLS FIRST, page_location NULLS FIRST,
    engagement_ms NULLS FIRST, event_value NULLS FIRST, params NULLS FIRST) = 1
), o AS (
  SELECT event_name, event_ts, CASE WHEN json_valid(params) AND json_type(params) = 'OBJECT' THEN CAST(params AS JSON) END AS doc FROM e
), k AS (
  SELECT event_name, event_ts, doc, unnest(json_keys(doc)) AS parameter FROM o WHERE doc IS NOT NULL
), v AS (
  SELECT event_name, event_ts, parameter, json_extract(doc, '$."' || parameter || '"') AS value FROM k
), t AS (
  SELECT *, CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                                  WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_type
  FROM v
)
SELECT event_name, parameter, value_type, count(*) AS events,
       count(*) / (SELECT count(*) FROM e WHERE e.event_name IS NOT DISTINCT FROM t.event_name) AS share,
       min(CASE WHEN value_type = 'number' THEN CAST(value AS DOUBLE) END) AS min_value,
       max(CASE WHEN value_type = 'number' THEN CAST(value AS DOUBLE) END) AS max_value,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM t GROUP BY 1, 2, 3
