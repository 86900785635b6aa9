-- Mails to each contact who complained about a campaign, in all and after the first opt-out.
WITH pairs AS (
    SELECT compaign_id, contact_id,
           list_sort(list_distinct(flatten(coalesce(list(complaint_type) FILTER (complaint_type IS NOT NULL), [])))) AS complaint_types
    FROM issues WHERE contact_id IS NOT NULL GROUP BY compaign_id, contact_id
), mails AS (
    SELECT DISTINCT event_id, compaign_id, contact_id, event_type, event_date FROM email_events
    WHERE event_date IS NOT NULL AND event_type IN ('sent', 'optout_click')
), optouts AS (
    SELECT contact_id, min(event_date) AS first_optout FROM mails WHERE event_type = 'optout_click' GROUP BY contact_id
)
SELECT p.compaign_id, p.contact_id, p.complaint_types,
       EXISTS (SELECT 1 FROM compaigns c WHERE c.compaign_id = p.compaign_id AND list_contains(c.mailing_list, p.contact_id)) AS on_list,
       count(m.event_id) FILTER (m.compaign_id = p.compaign_id) AS campaign_sends, count(m.event_id) AS all_sends,
       max(m.event_date) AS last_sent, o.first_optout,
       count(m.event_id) FILTER (m.event_date > o.first_optout) AS sends_after_optout
FROM pairs p
LEFT JOIN optouts o ON o.contact_id = p.contact_id
LEFT JOIN mails m ON m.contact_id = p.contact_id AND m.event_type = 'sent'
GROUP BY p.compaign_id, p.contact_id, p.complaint_types, o.first_optout
