-- Every run's candidate names; a name lands in the first run offering it unless in bronze.
WITH w AS (
  SELECT fetch_id, fetched_ts, member AS name, ordinal FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, member ORDER BY ordinal DESC) AS rn
    FROM archive_members WHERE NOT contains(member, '/') AND NOT starts_with(member, '.') AND suffix(member, '.csv')) WHERE rn = 1
), f AS (
  SELECT name, arg_min(fetch_id, (fetched_ts, fetch_id)) AS first_fetch FROM w GROUP BY name
)
SELECT w.fetch_id, w.name, w.ordinal,
  CASE WHEN w.fetch_id = f.first_fetch
        AND NOT EXISTS (SELECT 1 FROM zone_objects z WHERE z.zone = 'bronze' AND z.name = w.name)
       THEN 'landed' ELSE 'skipped' END AS status
FROM w JOIN f USING (name)
