-- Outcome of every scheduled send from one keyed draw per (campaign, day number, position) (seed 42).
WITH d AS (
    SELECT compaign_id, mailing_list, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
    FROM compaigns WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
      AND len(mailing_list) > 0
), s AS (
    SELECT compaign_id, day, CAST(pos - 1 AS INTEGER) AS list_pos, mailing_list[pos] AS contact_id
    FROM (SELECT *, unnest(range(1, len(mailing_list) + 1)) AS pos FROM d)
), u AS (SELECT *, ((('0x' || substr(md5(concat_ws('|', '42', 'outcome', coalesce(CAST(compaign_id AS VARCHAR), '\N'), coalesce(CAST(date_diff('day', DATE '1970-01-01', day) AS VARCHAR), '\N'), coalesce(CAST(list_pos AS VARCHAR), '\N'))), 1, 8))::BIGINT + 0.5) / 4294967296.0) AS u FROM s)
SELECT compaign_id, day, list_pos, contact_id,
       CASE WHEN u < 0.2 THEN 'undelivered' WHEN u < 0.232 THEN 'spam' WHEN u < 0.3856 THEN 'unopened'
            WHEN u < 0.44704 THEN 'opt-out' WHEN u < 0.612928 THEN 'click' ELSE 'open only' END AS outcome
FROM u
