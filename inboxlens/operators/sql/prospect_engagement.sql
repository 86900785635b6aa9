-- Per company: contacts, and those mailed, clicking, opting out or reporting spam.
WITH p AS (SELECT DISTINCT prospect_id FROM prospects),
f AS (
    SELECT contact_id,
           bool_or(event_type = 'sent') AS mailed, bool_or(event_type = 'click') AS clicked,
           bool_or(event_type = 'optout_click') AS opted_out, bool_or(event_type = 'spam') AS spammed
    FROM email_events WHERE contact_id IS NOT NULL GROUP BY contact_id
),
c AS (
    SELECT c.prospect_id, count(*) AS contacts,
           count_if(coalesce(f.mailed, false)) AS mailed, count_if(coalesce(f.clicked, false)) AS clicked,
           count_if(coalesce(f.opted_out, false)) AS opted_out, count_if(coalesce(f.spammed, false)) AS spammed
    FROM contacts c JOIN p USING (prospect_id) LEFT JOIN f USING (contact_id)
    GROUP BY c.prospect_id
)
SELECT p.prospect_id,
       CAST(coalesce(contacts, 0) AS BIGINT) AS contacts, CAST(coalesce(mailed, 0) AS BIGINT) AS mailed,
       CAST(coalesce(clicked, 0) AS BIGINT) AS clicked, CAST(coalesce(opted_out, 0) AS BIGINT) AS opted_out,
       CAST(coalesce(spammed, 0) AS BIGINT) AS spammed
FROM p LEFT JOIN c USING (prospect_id)
