-- Distinct events per property and name, with the property's display name if known.
SELECT c.property_id, p.display_name, c.event_name, c.total_events
FROM (SELECT property_id, event_name, count(DISTINCT event_id) AS total_events
      FROM web_events GROUP BY 1, 2) c
LEFT JOIN properties p ON p.property_id = c.property_id
