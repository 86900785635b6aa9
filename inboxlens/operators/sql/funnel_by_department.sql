-- Event totals and clicking contacts by the recipient's department.
SELECT c.department,
       CAST(count_if(e.event_type = 'sent') AS BIGINT) AS total_sent,
       CAST(count_if(e.event_type = 'delivered') AS BIGINT) AS total_delivered,
       CAST(count_if(e.event_type = 'spam') AS BIGINT) AS total_spam,
       CAST(count_if(e.event_type = 'html_open') AS BIGINT) AS total_opens,
       CAST(count_if(e.event_type = 'click') AS BIGINT) AS total_clicks,
       CAST(count_if(e.event_type = 'optout_click') AS BIGINT) AS total_optouts,
       CAST(count(DISTINCT CASE WHEN e.event_type = 'click' THEN c.contact_id END) AS BIGINT) AS unique_clickers
FROM email_events e JOIN contacts c ON e.contact_id = c.contact_id
GROUP BY c.department
