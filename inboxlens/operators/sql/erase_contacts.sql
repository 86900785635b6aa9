-- Rows of each table, and mailing-list places, that go with people who complained under the GDPR.
WITH people AS (SELECT DISTINCT contact_id FROM issues WHERE contact_id IS NOT NULL AND list_contains(complaint_type, 'GDPR')),
named AS (
    SELECT 'contacts' AS table_name, contact_id FROM contacts
    UNION ALL SELECT 'email_events', contact_id FROM email_events
    UNION ALL SELECT 'feedbacks', contact_id FROM feedbacks
    UNION ALL SELECT 'issues', contact_id FROM issues
)
SELECT table_name, count(*) AS rows_before, count(*) - count(p.contact_id) AS rows_after, count(p.contact_id) AS removed
FROM named n LEFT JOIN people p ON p.contact_id = n.contact_id GROUP BY table_name
UNION ALL
SELECT 'compaigns', (SELECT count(*) FROM compaigns), (SELECT count(*) FROM compaigns), count(*)
FROM (SELECT unnest(mailing_list) AS contact_id FROM compaigns) JOIN people USING (contact_id)
