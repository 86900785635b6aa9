-- Acquisition source per contact drawn with weights 10, 60, 15, 15 (seed 42).
SELECT contact_id,
       CASE WHEN u * 100 < 10 THEN 'referral' WHEN u * 100 < 70 THEN 'web'
            WHEN u * 100 < 85 THEN 'market' ELSE 'event' END AS drawn_source
FROM (SELECT contact_id, ((('0x' || substr(md5(concat_ws('|', '42', 'source', coalesce(CAST(contact_id AS VARCHAR), '\N'))), 1, 8))::BIGINT + 0.5) / 4294967296.0) AS u FROM contacts)
