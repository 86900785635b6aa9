-- Campaign cost divided by distinct clicking contacts.
WITH u AS (
    SELECT compaign_id, count(DISTINCT contact_id) AS n
    FROM email_events
    WHERE event_type = 'click' AND compaign_id IS NOT NULL AND contact_id IS NOT NULL
    GROUP BY compaign_id
)
SELECT c.compaign_id, c.cost, CAST(coalesce(u.n, 0) AS BIGINT) AS unique_clickers,
       CASE WHEN coalesce(u.n, 0) = 0 THEN NULL ELSE c.cost / u.n END AS cost_per_unique_click
FROM compaigns c LEFT JOIN u USING (compaign_id)
