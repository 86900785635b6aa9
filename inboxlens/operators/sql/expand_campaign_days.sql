-- Every mailing day of every campaign with valid dates.
SELECT compaign_id, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
FROM compaigns WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
