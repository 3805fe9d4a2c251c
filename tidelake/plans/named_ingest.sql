-- The latest fetch run's candidate names (highest ordinal wins) and their landing status.
WITH run AS (
  SELECT fetch_id FROM archive_members ORDER BY fetched_ts DESC, fetch_id DESC LIMIT 1
), c AS (
  SELECT member AS name, ref, ordinal, CAST(octet_length(content) AS BIGINT) AS length,
         row_number() OVER (PARTITION BY member ORDER BY ordinal DESC) AS rn
  FROM archive_members WHERE fetch_id = (SELECT fetch_id FROM run) AND NOT contains(member, '/') AND NOT starts_with(member, '.') AND suffix(member, '.csv')
)
SELECT name, ref, ordinal, length,
  CASE WHEN EXISTS (SELECT 1 FROM zone_objects z WHERE z.zone = 'bronze' AND z.name = c.name)
       THEN 'skipped' ELSE 'landed' END AS status
FROM c WHERE rn = 1
