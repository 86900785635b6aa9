-- Numbered contact slots of each distinct prospect.
WITH n AS (
    SELECT prospect_id, CAST(floor(10 * ln(employees) + 0.5) AS BIGINT) AS k
    FROM (SELECT DISTINCT ON (prospect_id) prospect_id, employees FROM prospects) WHERE employees >= 1
)
SELECT prospect_id, CAST(unnest(range(k)) AS INTEGER) AS ordinal FROM n WHERE k >= 1
