WITH kinds AS (
    SELECT contact_id, lower(regexp_replace(event_type, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS kind FROM email_events
), grounds AS (
    SELECT contact_id, true AS opted_out, false AS reported_spam, false AS complained FROM contacts WHERE opted_out
    UNION ALL SELECT contact_id, kind <> 'spam', kind = 'spam', false FROM kinds WHERE kind IN ('optout_click', 'unsubscribe', 'spam')
    UNION ALL SELECT contact_id, false, false, true FROM issues
)
SELECT contact_id, bool_or(opted_out), bool_or(reported_spam), bool_or(complained)
FROM grounds WHERE contact_id IS NOT NULL GROUP BY contact_id
