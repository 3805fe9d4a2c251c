-- One run stamp (to the second, fraction dropped) on every property row.
SELECT property_id, '2024-06-30 23:59:59' AS sync_date
FROM properties
