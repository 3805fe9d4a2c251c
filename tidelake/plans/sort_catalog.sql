-- Every entry ranked by votes descending, nulls last, ties by ref.
SELECT ref, votes, row_number() OVER (ORDER BY votes DESC NULLS LAST, ref) AS rank
FROM catalog_entries
