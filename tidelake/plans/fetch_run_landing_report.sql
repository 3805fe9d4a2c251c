-- Per fetch run entry: members, CSV candidates, those already in bronze, new and empty.
WITH b AS (SELECT DISTINCT name FROM zone_objects WHERE zone = 'bronze'),
a AS (
  SELECT a.*, (NOT contains(member, '/') AND NOT starts_with(member, '.') AND suffix(member, '.csv')) AS cand, b.name IS NOT NULL AS in_bronze
  FROM archive_members a LEFT JOIN b ON b.name = a.member
)
SELECT fetch_id, ordinal, any_value(ref) AS ref, any_value(fetched_ts) AS fetched_ts, count(*) AS members,
       count(*) FILTER (WHERE cand) AS candidates,
       count(*) FILTER (WHERE cand AND in_bronze) AS present,
       count(*) FILTER (WHERE cand AND NOT in_bronze) AS fresh,
       count(*) FILTER (WHERE cand AND octet_length(content) = 0) AS empty_files
FROM a GROUP BY fetch_id, ordinal
