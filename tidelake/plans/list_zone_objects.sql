-- Objects of the bronze zone with their sizes.
SELECT DISTINCT name, size_bytes FROM zone_objects WHERE zone = 'bronze'
