-- Catalog entries whose lower-cased title contains 'widget'.
SELECT ref, title FROM catalog_entries WHERE contains(lower(title), 'widget')
