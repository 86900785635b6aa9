-- Distinct clicking contacts per (UTC day, campaign).
SELECT CAST(timezone('UTC', event_date) AS DATE) AS date,
       compaign_id,
       CAST(count(DISTINCT contact_id) AS BIGINT) AS distinct_clickers
FROM email_events
WHERE event_type = 'click' AND compaign_id IS NOT NULL AND contact_id IS NOT NULL
GROUP BY 1, 2
