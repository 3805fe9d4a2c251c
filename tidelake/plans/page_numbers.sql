-- Pages 1..ceil(votes / 20) per entry; [] for votes <= 0, null for null votes.
SELECT ref,
  CASE WHEN votes IS NULL THEN NULL
       WHEN votes > 0 THEN CAST(range(1, CAST(ceil(votes / 20.0) AS BIGINT) + 1) AS INTEGER[])
       ELSE CAST([] AS INTEGER[]) END AS pages
FROM catalog_entries
