-- The most mails that each contact got within seven days, and the first day of the earliest such span.
WITH mails AS (
    SELECT DISTINCT event_id, contact_id, compaign_id, CAST(event_date AS DATE) AS day
    FROM email_events WHERE event_type = 'sent' AND contact_id IS NOT NULL AND event_date IS NOT NULL
), spans AS (
    SELECT d.contact_id, d.day, count(*) AS n
    FROM (SELECT DISTINCT contact_id, day FROM mails) d
    JOIN mails m ON m.contact_id = d.contact_id AND m.day BETWEEN d.day AND d.day + 6
    GROUP BY d.contact_id, d.day
), peaks AS (SELECT contact_id, max(n) AS peak FROM spans GROUP BY contact_id)
SELECT m.contact_id, count(*) AS sends, count(DISTINCT m.compaign_id) AS campaigns, any_value(p.peak) AS peak_sends,
       (SELECT min(s.day) FROM spans s WHERE s.contact_id = m.contact_id AND s.n = any_value(p.peak)) AS peak_start
FROM mails m JOIN peaks p ON p.contact_id = m.contact_id
GROUP BY m.contact_id
