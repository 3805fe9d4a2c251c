-- Normal forms (NFC, outer spaces and tabs removed, lower case) held by several exact names.
WITH f AS (
  SELECT event_name, event_id, lower(trim(nfc_normalize(event_name), E' \t')) AS form
  FROM web_events WHERE event_name IS NOT NULL
)
SELECT form, list_sort(list_distinct(list(event_name))) AS variants, count(DISTINCT event_id) AS events
FROM f GROUP BY form HAVING count(DISTINCT event_name) >= 2
