-- Members whose base name is already a bronze object name.
SELECT DISTINCT fetch_id, ordinal, member, string_split(member, '/')[-1] AS base
FROM archive_members a
WHERE EXISTS (SELECT 1 FROM zone_objects z WHERE z.zone = 'bronze' AND z.name = string_split(a.member, '/')[-1])
