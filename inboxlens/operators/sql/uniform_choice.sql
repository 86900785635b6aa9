-- Template label per campaign, uniform over 20 templates (seed 42).
SELECT compaign_id, 'Template ' || CAST(CAST(floor(((('0x' || substr(md5(concat_ws('|', '42', 'template', coalesce(CAST(compaign_id AS VARCHAR), '\N'))), 1, 8))::BIGINT + 0.5) / 4294967296.0) * 20) AS BIGINT) AS VARCHAR) AS drawn_template
FROM compaigns
