-- Candidate names held with more than one distinct content.
SELECT member AS name, count(DISTINCT ref) AS refs, count(DISTINCT content) AS versions,
       count(DISTINCT fetch_id) AS fetches
FROM archive_members WHERE NOT contains(member, '/') AND NOT starts_with(member, '.') AND suffix(member, '.csv')
GROUP BY member HAVING count(DISTINCT content) > 1
