-- Revenue per distinct prospect: ln(employees) times U(10, 500), rounded half up to cents (seed 42).
SELECT prospect_id,
       CASE WHEN employees >= 1 THEN floor(ln(employees) * (10.0 + ((('0x' || substr(md5(concat_ws('|', '42', 'revenue', coalesce(CAST(prospect_id AS VARCHAR), '\N'))), 1, 8))::BIGINT + 0.5) / 4294967296.0) * 490.0) * 100.0 + 0.5) / 100.0 END AS drawn_revenue
FROM (SELECT DISTINCT ON (prospect_id) prospect_id, employees FROM prospects)
