-- Campaign days whose daily metrics break the funnel order.
WITH ranked AS (
    SELECT *, CAST(timezone('UTC', event_date) AS DATE) AS date,
           row_number() OVER (PARTITION BY event_type, compaign_id, contact_id ORDER BY event_date NULLS FIRST) AS rn
    FROM email_events
), d AS (
    SELECT date, compaign_id,
           count_if(event_type = 'click' AND rn = 1) AS u, count_if(event_type = 'sent') AS s,
           count_if(event_type = 'delivered') AS dl, count_if(event_type = 'spam') AS sp,
           count_if(event_type = 'html_open') AS o, count_if(event_type = 'click') AS c,
           count_if(event_type = 'optout_click') AS oo
    FROM ranked GROUP BY 1, 2
)
SELECT date, compaign_id, s < dl AS sent_lt_delivered, dl < o + sp AS delivered_lt_opens_spam,
       o < c + oo AS opens_lt_clicks_optouts, c < u AS clicks_lt_unique
FROM d WHERE s < dl OR dl < o + sp OR o < c + oo OR c < u
