-- Reported totals per response and name against distinct events recomputed for its range.
WITH r AS (
  SELECT response_id, property_id, CAST(start_date AS DATE) AS s,
         CASE WHEN end_date = 'today' THEN CAST(timezone('UTC', requested_ts) AS DATE)
              ELSE CAST(end_date AS DATE) END AS e
  FROM report_responses
), rep AS (
  SELECT response_id, rows[i].dimension_values[1].value AS event_name,
         sum(TRY_CAST(rows[i].metric_values[1].value AS BIGINT)) AS reported
  FROM report_responses, range(1, len(rows) + 1) t(i)
  GROUP BY 1, 2
), obs AS (
  SELECT r.response_id, w.event_name, count(DISTINCT w.event_id) AS observed
  FROM r JOIN web_events w ON w.property_id = r.property_id
   AND CAST(timezone('UTC', w.event_ts) AS DATE) BETWEEN r.s AND r.e
  GROUP BY 1, 2
)
SELECT coalesce(rep.response_id, obs.response_id) AS response_id, r.property_id,
       CASE WHEN rep.response_id IS NOT NULL THEN rep.event_name ELSE obs.event_name END AS event_name,
       rep.reported, coalesce(obs.observed, 0) AS observed,
       coalesce(obs.observed, 0) - rep.reported AS diff
FROM rep FULL OUTER JOIN obs
  ON rep.response_id = obs.response_id AND rep.event_name IS NOT DISTINCT FROM obs.event_name
JOIN r ON r.response_id = coalesce(rep.response_id, obs.response_id)
