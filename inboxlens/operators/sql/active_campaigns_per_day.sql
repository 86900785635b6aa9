-- Campaigns mailing on each calendar day and the sum of their list lengths.
WITH c AS (
    SELECT compaign_id, start_date, end_date, coalesce(len(mailing_list), 0) AS entries
    FROM compaigns WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
), d AS (
    SELECT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day, entries FROM c
)
SELECT day, CAST(count(*) AS BIGINT) AS active_campaigns, CAST(sum(entries) AS BIGINT) AS list_entries
FROM d GROUP BY day
