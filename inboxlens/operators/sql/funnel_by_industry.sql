-- Event totals by the industry of the recipient's company.
WITH p AS (SELECT DISTINCT ON (prospect_id) prospect_id, industry FROM prospects)
SELECT p.industry,
       CAST(count_if(e.event_type = 'sent') AS BIGINT) AS total_sent,
       CAST(count_if(e.event_type = 'delivered') AS BIGINT) AS total_delivered,
       CAST(count_if(e.event_type = 'spam') AS BIGINT) AS total_spam,
       CAST(count_if(e.event_type = 'html_open') AS BIGINT) AS total_opens,
       CAST(count_if(e.event_type = 'click') AS BIGINT) AS total_clicks,
       CAST(count_if(e.event_type = 'optout_click') AS BIGINT) AS total_optouts
FROM email_events e JOIN contacts c ON e.contact_id = c.contact_id JOIN p ON c.prospect_id = p.prospect_id
GROUP BY p.industry
