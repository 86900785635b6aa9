WITH known AS (
    SELECT DISTINCT event_id, event_type, contact_id, event_date FROM email_events
    WHERE event_type IN ('sent', 'optout_click') AND contact_id IS NOT NULL AND event_date IS NOT NULL
), optouts AS (
    SELECT contact_id, min(event_date) AS optout FROM known WHERE event_type = 'optout_click' GROUP BY contact_id
), people AS (
    SELECT contact_id, count(*) AS mails, bool_or(optout IS NOT NULL) AS gone
    FROM known LEFT JOIN optouts USING (contact_id)
    WHERE event_type = 'sent' AND (optout IS NULL OR event_date <= optout) GROUP BY contact_id
), numbers AS (
    SELECT unnest(range(1, (SELECT max(mails) FROM people) + 1)) AS mail_number
), steps AS (
    SELECT mail_number, (SELECT count(*) FROM people WHERE mails >= mail_number) AS at_risk,
           (SELECT count(*) FROM people WHERE mails = mail_number AND gone) AS optouts FROM numbers
)
SELECT mail_number, at_risk, optouts, product(1 - optouts / at_risk) OVER (ORDER BY mail_number) AS remaining_share FROM steps
