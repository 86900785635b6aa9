-- Delivery, spam, open, click-through and opt-out rates per campaign.
WITH t AS (
    SELECT compaign_id,
           count_if(event_type = 'sent') AS s,
           count_if(event_type = 'delivered') AS d,
           count_if(event_type = 'spam') AS sp,
           count_if(event_type = 'html_open') AS o,
           count_if(event_type = 'optout_click') AS oo,
           count(DISTINCT CASE WHEN event_type = 'click' THEN contact_id END) AS uc
    FROM email_events WHERE compaign_id IS NOT NULL GROUP BY compaign_id
)
SELECT compaign_id,
       CASE WHEN s = 0 THEN NULL ELSE d::DOUBLE / s END AS delivery_rate,
       CASE WHEN d = 0 THEN NULL ELSE sp::DOUBLE / d END AS spam_rate,
       CASE WHEN d = 0 THEN NULL ELSE o::DOUBLE / d END AS open_rate,
       CASE WHEN d = 0 THEN NULL ELSE uc::DOUBLE / d END AS click_rate,
       CASE WHEN d = 0 THEN NULL ELSE oo::DOUBLE / d END AS optout_rate
FROM t
