WITH kinds AS (
    SELECT contact_id, event_date, lower(regexp_replace(event_type, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS kind FROM email_events
), clicks AS (
    SELECT contact_id, max(event_date) AS last_click FROM kinds WHERE kind = 'click' GROUP BY contact_id
)
SELECT row_number() OVER (ORDER BY last_click DESC NULLS LAST, contact_id) - 1 AS list_pos, contact_id, last_click
FROM contacts LEFT JOIN clicks USING (contact_id)
WHERE opted_out IS NOT TRUE
  AND NOT EXISTS (SELECT 1 FROM issues i WHERE i.contact_id = contacts.contact_id)
  AND NOT EXISTS (SELECT 1 FROM kinds k WHERE k.contact_id = contacts.contact_id AND k.kind IN ('optout_click', 'unsubscribe', 'spam'))
