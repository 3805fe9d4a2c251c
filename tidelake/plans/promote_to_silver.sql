-- Bronze CSV objects whose names silver does not hold.
SELECT DISTINCT name, size_bytes, content_md5 FROM zone_objects b
WHERE zone = 'bronze' AND NOT contains(name, '/') AND NOT starts_with(name, '.') AND suffix(name, '.csv')
  AND NOT EXISTS (SELECT 1 FROM zone_objects s WHERE s.zone = 'silver' AND s.name = b.name)
