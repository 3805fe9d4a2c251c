-- Contents held under at least two distinct (ref, member) pairs.
SELECT md5(content) AS md5, CAST(octet_length(content) AS BIGINT) AS length, count(*) AS copies,
       count(DISTINCT member) AS names, count(DISTINCT ref) AS refs, min(fetched_ts) AS first_fetched_ts
FROM archive_members
GROUP BY content
HAVING count(DISTINCT (ref, member)) >= 2
