-- Deepest funnel outcome and number of distinct sends per (campaign, contact, UTC day).
SELECT compaign_id, contact_id, CAST(timezone('UTC', event_date) AS DATE) AS date,
       CASE WHEN bool_or(event_type = 'optout_click') THEN 'opt-out'
            WHEN bool_or(event_type = 'click') THEN 'click'
            WHEN bool_or(event_type = 'html_open') THEN 'open only'
            WHEN bool_or(event_type = 'spam') THEN 'spam'
            WHEN bool_or(event_type = 'delivered') THEN 'unopened'
            ELSE 'undelivered' END AS outcome,
       CAST(count(DISTINCT CASE WHEN event_type = 'sent' THEN event_id END) AS BIGINT) AS sends
FROM email_events
WHERE compaign_id IS NOT NULL AND contact_id IS NOT NULL AND event_date IS NOT NULL
  AND event_type IN ('sent', 'delivered', 'spam', 'html_open', 'optout_click', 'click')
GROUP BY 1, 2, 3
