-- Start up to 730 days before 2026-06-30 and end 10 to 90 days later, per campaign (seed 42).
WITH s AS (
    SELECT compaign_id,
           CAST(DATE '2026-06-30' - CAST(floor(((('0x' || substr(md5(concat_ws('|', '42', 'start', coalesce(CAST(compaign_id AS VARCHAR), '\N'))), 1, 8))::BIGINT + 0.5) / 4294967296.0) * 731) AS INTEGER) AS DATE) AS drawn_start,
           CAST(10 + floor(((('0x' || substr(md5(concat_ws('|', '42', 'length', coalesce(CAST(compaign_id AS VARCHAR), '\N'))), 1, 8))::BIGINT + 0.5) / 4294967296.0) * 81) AS INTEGER) AS len
    FROM compaigns
)
SELECT compaign_id, drawn_start, CAST(drawn_start + len AS DATE) AS drawn_end FROM s
