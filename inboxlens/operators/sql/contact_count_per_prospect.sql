-- Contacts per distinct prospect: round(10 ln employees), null below one employee.
SELECT prospect_id,
       CASE WHEN employees >= 1 THEN CAST(floor(10 * ln(employees) + 0.5) AS BIGINT) END AS n_contacts
FROM (SELECT DISTINCT ON (prospect_id) prospect_id, employees FROM prospects)
