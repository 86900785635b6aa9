-- Event totals by the recipient's device, normalised for case and surrounding white space.
WITH c AS (
    SELECT contact_id,
           CASE lower(regexp_replace(device, '^\s+|\s+$', '', 'g'))
               WHEN 'mobile' THEN 'Mobile' WHEN 'desktop' THEN 'Desktop' WHEN 'tablet' THEN 'Tablet'
               WHEN 'smart tv' THEN 'Smart TV' WHEN 'gaming console' THEN 'Gaming Console'
               WHEN 'laptop' THEN 'Laptop' WHEN 'e-reader' THEN 'E-reader' END AS device
    FROM contacts
)
SELECT c.device,
       CAST(count_if(e.event_type = 'sent') AS BIGINT) AS total_sent,
       CAST(count_if(e.event_type = 'delivered') AS BIGINT) AS total_delivered,
       CAST(count_if(e.event_type = 'spam') AS BIGINT) AS total_spam,
       CAST(count_if(e.event_type = 'html_open') AS BIGINT) AS total_opens,
       CAST(count_if(e.event_type = 'click') AS BIGINT) AS total_clicks,
       CAST(count_if(e.event_type = 'optout_click') AS BIGINT) AS total_optouts
FROM email_events e JOIN c ON e.contact_id = c.contact_id
GROUP BY c.device
