-- Newest bytes per candidate name, skipped when bronze holds the name.
WITH c AS (
  SELECT member AS name, content,
         row_number() OVER (PARTITION BY member ORDER BY fetched_ts DESC, fetch_id DESC, ordinal DESC) AS rn
  FROM archive_members WHERE NOT contains(member, '/') AND NOT starts_with(member, '.') AND suffix(member, '.csv')
)
SELECT name, CAST(octet_length(content) AS BIGINT) AS length, md5(content) AS md5,
  CASE WHEN EXISTS (SELECT 1 FROM zone_objects z WHERE z.zone = 'bronze' AND z.name = c.name)
       THEN 'skipped' ELSE 'landed' END AS status
FROM c WHERE rn = 1
