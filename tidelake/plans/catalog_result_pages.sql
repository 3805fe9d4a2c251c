-- Page and position of the first 45 'widget' matches, 20 per page.
SELECT CAST((rank - 1) // 20 + 1 AS INTEGER) AS page, CAST((rank - 1) % 20 + 1 AS INTEGER) AS pos, ref
FROM (
  SELECT row_number() OVER (ORDER BY votes DESC NULLS LAST, ref) AS rank, ref
  FROM catalog_entries WHERE contains(lower(title), 'widget')
) WHERE rank <= 45
