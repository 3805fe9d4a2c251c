-- Top-level lower-case CSV members with their bytes.
SELECT DISTINCT fetch_id, ordinal, member, CAST(octet_length(content) AS BIGINT) AS length, content
FROM archive_members WHERE NOT contains(member, '/') AND NOT starts_with(member, '.') AND suffix(member, '.csv')
