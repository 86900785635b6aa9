-- Contact ids produced by more than one (prospect, ordinal) slot.
WITH p AS (SELECT DISTINCT ON (prospect_id) prospect_id, employees FROM prospects),
n AS (SELECT prospect_id, CAST(floor(10 * ln(employees) + 0.5) AS BIGINT) AS k FROM p WHERE employees >= 1),
s AS (SELECT prospect_id, CAST(CAST(prospect_id AS VARCHAR) || CAST(unnest(range(k)) AS VARCHAR) AS BIGINT) AS contact_id
      FROM n WHERE k >= 1)
SELECT contact_id, CAST(count(*) AS BIGINT) AS slots, list_sort(list(DISTINCT prospect_id)) AS prospect_ids
FROM s GROUP BY contact_id HAVING count(*) >= 2
