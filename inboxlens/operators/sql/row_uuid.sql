-- A new UUID-shaped id per event row from the keyed digest of (event id, copy number) (seed 42).
WITH n AS (
    SELECT event_id, row_number() OVER (PARTITION BY event_id) AS copy_no FROM email_events
), h AS (SELECT event_id, md5(concat_ws('|', '42', 'uuid', event_id, CAST(copy_no AS VARCHAR))) AS h FROM n)
SELECT event_id,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-4' || substr(h, 14, 3) || '-'
       || ['8', '9', 'a', 'b'][(('0x' || substr(h, 17, 1))::INTEGER % 4) + 1] || substr(h, 18, 3) || '-'
       || substr(h, 21, 12) AS new_event_id
FROM h
