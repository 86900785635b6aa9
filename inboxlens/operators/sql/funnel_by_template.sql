-- Campaign counts, event totals and open rate by mail template.
WITH t AS (
    SELECT compaign_id,
           count_if(event_type = 'sent') AS s, count_if(event_type = 'delivered') AS d,
           count_if(event_type = 'html_open') AS o, count_if(event_type = 'click') AS c
    FROM email_events GROUP BY compaign_id
)
SELECT template,
       CAST(count(*) AS BIGINT) AS campaigns,
       CAST(coalesce(sum(s), 0) AS BIGINT) AS total_sent,
       CAST(coalesce(sum(d), 0) AS BIGINT) AS total_delivered,
       CAST(coalesce(sum(o), 0) AS BIGINT) AS total_opens,
       CAST(coalesce(sum(c), 0) AS BIGINT) AS total_clicks,
       CASE WHEN coalesce(sum(d), 0) = 0 THEN NULL ELSE sum(o)::DOUBLE / sum(d) END AS open_rate
FROM compaigns LEFT JOIN t USING (compaign_id)
GROUP BY template
