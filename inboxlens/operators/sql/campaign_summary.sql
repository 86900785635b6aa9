-- One dashboard row per campaign: attributes, list size, all-time funnel, complaints and replies.
WITH t AS (
    SELECT compaign_id,
           count_if(event_type = 'sent') AS total_sent, count_if(event_type = 'delivered') AS total_delivered,
           count_if(event_type = 'html_open') AS total_opens, count_if(event_type = 'click') AS total_clicks,
           count(DISTINCT CASE WHEN event_type = 'click' THEN contact_id END) AS unique_clickers,
           count_if(event_type = 'optout_click') AS total_optouts, count_if(event_type = 'spam') AS total_spam
    FROM email_events WHERE compaign_id IS NOT NULL GROUP BY compaign_id
), i AS (SELECT compaign_id, count(*) AS complaints FROM issues WHERE compaign_id IS NOT NULL GROUP BY 1),
f AS (
    SELECT compaign_id, count_if(length(regexp_replace(feedbacks, '^\s+|\s+$', '', 'g')) > 0) AS replies
    FROM feedbacks WHERE compaign_id IS NOT NULL GROUP BY 1
)
SELECT c.compaign_id, c.campaign_name, c.template, c.start_date, c.end_date,
       CAST(coalesce(len(c.mailing_list), 0) AS INTEGER) AS list_size, c.cost,
       CAST(coalesce(total_sent, 0) AS BIGINT) AS total_sent, CAST(coalesce(total_delivered, 0) AS BIGINT) AS total_delivered,
       CAST(coalesce(total_opens, 0) AS BIGINT) AS total_opens, CAST(coalesce(total_clicks, 0) AS BIGINT) AS total_clicks,
       CAST(coalesce(unique_clickers, 0) AS BIGINT) AS unique_clickers,
       CAST(coalesce(total_optouts, 0) AS BIGINT) AS total_optouts, CAST(coalesce(total_spam, 0) AS BIGINT) AS total_spam,
       CAST(coalesce(complaints, 0) AS BIGINT) AS complaints, CAST(coalesce(replies, 0) AS BIGINT) AS replies,
       CASE WHEN coalesce(unique_clickers, 0) > 0 THEN c.cost / unique_clickers END AS cost_per_unique_click
FROM compaigns c LEFT JOIN t USING (compaign_id) LEFT JOIN i USING (compaign_id) LEFT JOIN f USING (compaign_id)
