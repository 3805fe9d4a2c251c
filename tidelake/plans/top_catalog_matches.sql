-- The first 45 'widget' matches in votes order.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY votes DESC NULLS LAST, ref) AS INTEGER) AS rank, ref, title, votes
  FROM catalog_entries WHERE contains(lower(title), 'widget')
) WHERE rank <= 45
