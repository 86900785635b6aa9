-- Contacts with an opt-out click whose stored flag is false or missing.
SELECT c.contact_id, c.opted_out,
       CAST(count(*) AS BIGINT) AS optout_clicks,
       CAST(count(DISTINCT e.compaign_id) AS BIGINT) AS campaigns,
       min(e.event_date) AS first_optout
FROM contacts c JOIN email_events e ON e.contact_id = c.contact_id
WHERE e.event_type = 'optout_click' AND NOT coalesce(c.opted_out, false)
GROUP BY c.contact_id, c.opted_out
