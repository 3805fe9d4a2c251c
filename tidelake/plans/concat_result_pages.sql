-- Pages of the 'movies' search, then of the 'film' search, numbered in order.
WITH p AS (
  SELECT 0 AS part, 'movies' AS term, rank, ref FROM (
    SELECT row_number() OVER (ORDER BY votes DESC NULLS LAST, ref) AS rank, ref
    FROM catalog_entries WHERE contains(lower(title), 'movies')) WHERE rank <= 45
  UNION ALL
  SELECT 1, 'film', rank, ref FROM (
    SELECT row_number() OVER (ORDER BY votes DESC NULLS LAST, ref) AS rank, ref
    FROM catalog_entries WHERE contains(lower(title), 'film')) WHERE rank <= 45
)
SELECT CAST(row_number() OVER (ORDER BY part, rank) AS INTEGER) AS seq, term,
       CAST((rank - 1) // 20 + 1 AS INTEGER) AS page, CAST((rank - 1) % 20 + 1 AS INTEGER) AS pos, ref
FROM p
