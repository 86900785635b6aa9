-- All-time type totals, distinct clickers and first/last UTC day per campaign.
SELECT compaign_id,
       CAST(count_if(event_type = 'sent') AS BIGINT) AS total_sent,
       CAST(count_if(event_type = 'delivered') AS BIGINT) AS total_delivered,
       CAST(count_if(event_type = 'spam') AS BIGINT) AS total_spam,
       CAST(count_if(event_type = 'html_open') AS BIGINT) AS total_opens,
       CAST(count_if(event_type = 'click') AS BIGINT) AS total_clicks,
       CAST(count_if(event_type = 'optout_click') AS BIGINT) AS total_optouts,
       CAST(count(DISTINCT CASE WHEN event_type = 'click' THEN contact_id END) AS BIGINT) AS unique_clickers,
       min(CAST(timezone('UTC', event_date) AS DATE)) AS first_day,
       max(CAST(timezone('UTC', event_date) AS DATE)) AS last_day
FROM email_events
WHERE compaign_id IS NOT NULL
GROUP BY compaign_id
