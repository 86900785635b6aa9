-- Event totals and distinct clickers of each campaign day and the six days before it.
WITH dated AS (
    SELECT CAST(event_date AS DATE) AS date, compaign_id, contact_id, event_type
    FROM email_events WHERE compaign_id IS NOT NULL AND event_date IS NOT NULL
), days AS (SELECT DISTINCT date, compaign_id FROM dated)
SELECT d.date, d.compaign_id,
       count(DISTINCT e.contact_id) FILTER (e.event_type = 'click') AS unique_clickers,
       count(*) FILTER (e.event_type = 'sent') AS total_sent,
       count(*) FILTER (e.event_type = 'delivered') AS total_delivered,
       count(*) FILTER (e.event_type = 'spam') AS total_spam,
       count(*) FILTER (e.event_type = 'html_open') AS total_opens,
       count(*) FILTER (e.event_type = 'click') AS total_clicks,
       count(*) FILTER (e.event_type = 'optout_click') AS total_optouts
FROM days d JOIN dated e ON e.compaign_id = d.compaign_id AND e.date BETWEEN d.date - 6 AND d.date
GROUP BY d.date, d.compaign_id
