-- Values routed to each branch per workflow and UTC push date.
WITH r AS (
  SELECT dag_name, CAST(timezone('UTC', pushed_ts) AS DATE) AS push_date,
    CASE WHEN regexp_matches(value_json, '^[ \t\n\r]*-?[0-9]') AND json_valid(value_json)
          AND TRY_CAST(trim(value_json, E' \t\n\r') AS DOUBLE) = 42 THEN 't2' ELSE 't3' END AS route
  FROM task_values WHERE task_name = 't1' AND value_key = 'my_key'
)
SELECT dag_name, push_date, count(*) FILTER (WHERE route = 't2') AS to_t2,
       count(*) FILTER (WHERE route = 't3') AS to_t3
FROM r GROUP BY 1, 2
