-- Bronze objects whose newest fetched bytes under the same name differ.
WITH c AS (
  SELECT member AS name, md5(content) AS latest_md5, ref AS latest_ref, fetch_id AS latest_fetch_id,
         row_number() OVER (PARTITION BY member ORDER BY fetched_ts DESC, fetch_id DESC, ordinal DESC) AS rn
  FROM archive_members WHERE NOT contains(member, '/') AND NOT starts_with(member, '.') AND suffix(member, '.csv')
)
SELECT DISTINCT z.name, z.content_md5 AS zone_md5, c.latest_md5, c.latest_ref, c.latest_fetch_id
FROM zone_objects z JOIN c ON c.name = z.name AND c.rn = 1
WHERE z.zone = 'bronze' AND z.content_md5 <> c.latest_md5
