-- Contact slot ids: the digits of the prospect id followed by the digits of the ordinal.
WITH n AS (
    SELECT prospect_id, CAST(floor(10 * ln(employees) + 0.5) AS BIGINT) AS k
    FROM (SELECT DISTINCT ON (prospect_id) prospect_id, employees FROM prospects) WHERE employees >= 1
), s AS (SELECT prospect_id, CAST(unnest(range(k)) AS INTEGER) AS ordinal FROM n WHERE k >= 1)
SELECT prospect_id, ordinal, CAST(CAST(prospect_id AS VARCHAR) || CAST(ordinal AS VARCHAR) AS BIGINT) AS contact_id FROM s
