-- Per run and member path, the row with the highest ordinal and the number of rows.
SELECT fetch_id, member, ordinal, ref, content, CAST(versions AS INTEGER) AS versions FROM (
  SELECT *, count(*) OVER (PARTITION BY fetch_id, member) AS versions,
         row_number() OVER (PARTITION BY fetch_id, member ORDER BY ordinal DESC) AS rn
  FROM (SELECT DISTINCT * FROM archive_members)
) WHERE rn = 1
