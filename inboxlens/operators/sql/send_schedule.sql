-- Every campaign day paired with every list entry.
WITH d AS (
    SELECT compaign_id, mailing_list, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
    FROM compaigns WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
      AND len(mailing_list) > 0
)
SELECT compaign_id, day, CAST(pos - 1 AS INTEGER) AS list_pos, mailing_list[pos] AS contact_id
FROM (SELECT *, unnest(range(1, len(mailing_list) + 1)) AS pos FROM d)
