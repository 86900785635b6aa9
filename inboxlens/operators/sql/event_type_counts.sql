-- Six exact event-type totals per (UTC day, campaign).
SELECT CAST(timezone('UTC', event_date) AS DATE) AS date,
       compaign_id,
       CAST(count_if(event_type = 'sent') AS BIGINT) AS total_sent,
       CAST(count_if(event_type = 'delivered') AS BIGINT) AS total_delivered,
       CAST(count_if(event_type = 'spam') AS BIGINT) AS total_spam,
       CAST(count_if(event_type = 'html_open') AS BIGINT) AS total_opens,
       CAST(count_if(event_type = 'click') AS BIGINT) AS total_clicks,
       CAST(count_if(event_type = 'optout_click') AS BIGINT) AS total_optouts
FROM email_events
GROUP BY 1, 2
