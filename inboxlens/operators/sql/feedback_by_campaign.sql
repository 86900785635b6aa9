-- Non-empty and empty replies, distinct repliers and mean reply length per campaign.
WITH f AS (
    SELECT compaign_id, contact_id, regexp_replace(feedbacks, '^\s+|\s+$', '', 'g') AS reply
    FROM feedbacks WHERE compaign_id IS NOT NULL
)
SELECT compaign_id,
       CAST(count_if(reply IS NOT NULL AND length(reply) > 0) AS BIGINT) AS replies,
       CAST(count_if(reply IS NULL OR length(reply) = 0) AS BIGINT) AS empty_replies,
       CAST(count(DISTINCT CASE WHEN length(reply) > 0 THEN contact_id END) AS BIGINT) AS distinct_contacts,
       avg(CASE WHEN length(reply) > 0 THEN length(reply) END) AS avg_chars
FROM f GROUP BY compaign_id
