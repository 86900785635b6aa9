-- Mails sent after a contact's first opt-out of a campaign.
WITH ev AS (
    SELECT * FROM email_events
    WHERE compaign_id IS NOT NULL AND contact_id IS NOT NULL AND event_date IS NOT NULL
), f AS (
    SELECT compaign_id, contact_id, min(event_date) AS first_optout
    FROM ev WHERE event_type = 'optout_click' GROUP BY 1, 2
)
SELECT f.compaign_id, f.contact_id, f.first_optout,
       CAST(count(*) AS BIGINT) AS sends_after, max(ev.event_date) AS last_sent
FROM f JOIN ev ON ev.compaign_id = f.compaign_id AND ev.contact_id = f.contact_id
WHERE ev.event_type = 'sent' AND ev.event_date > f.first_optout
GROUP BY 1, 2, 3
