-- Clicks, campaigns and clickers by call-to-action type.
SELECT metadata['cta'] AS cta,
       CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(DISTINCT compaign_id) AS BIGINT) AS campaigns,
       CAST(count(DISTINCT contact_id) AS BIGINT) AS clickers
FROM email_events WHERE event_type = 'click'
GROUP BY 1
