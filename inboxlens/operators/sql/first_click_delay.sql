-- First send, first click and whole minutes between, per clicking (campaign, contact).
WITH p AS (
    SELECT compaign_id, contact_id,
           min(CASE WHEN event_type = 'sent' THEN event_date END) AS first_sent,
           min(CASE WHEN event_type = 'click' THEN event_date END) AS first_click
    FROM email_events
    WHERE compaign_id IS NOT NULL AND contact_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT compaign_id, contact_id, first_sent, first_click,
       CAST(trunc((epoch_us(first_click) - epoch_us(first_sent)) / 60000000.0) AS BIGINT) AS minutes_to_click
FROM p WHERE first_click IS NOT NULL
