-- 't2' for values that are one JSON number equal to 42, else 't3'.
SELECT run_id,
  CASE WHEN regexp_matches(value_json, '^[ \t\n\r]*-?[0-9]') AND json_valid(value_json)
        AND TRY_CAST(trim(value_json, E' \t\n\r') AS DOUBLE) = 42 THEN 't2' ELSE 't3' END AS route
FROM task_values WHERE task_name = 't1' AND value_key = 'my_key'
