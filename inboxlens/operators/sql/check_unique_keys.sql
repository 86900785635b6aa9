-- Key profile of the four identified tables.
WITH k AS (
    SELECT 'prospects' AS table_name, 'prospect_id' AS key_column, CAST(prospect_id AS VARCHAR) AS k, (SELECT count(*) FROM (SELECT DISTINCT * FROM prospects)) AS d FROM prospects
    UNION ALL SELECT 'contacts', 'contact_id', CAST(contact_id AS VARCHAR), (SELECT count(*) FROM (SELECT DISTINCT * FROM contacts)) FROM contacts
    UNION ALL SELECT 'compaigns', 'compaign_id', CAST(compaign_id AS VARCHAR), (SELECT count(*) FROM (SELECT DISTINCT * FROM compaigns)) FROM compaigns
    UNION ALL SELECT 'email_events', 'event_id', event_id, (SELECT count(*) FROM (SELECT DISTINCT event_id, compaign_id, contact_id, event_type, event_date, map_entries(metadata) FROM email_events)) FROM email_events
), per_key AS (
    SELECT table_name, key_column, k, any_value(d) AS d, count(*) AS n FROM k GROUP BY 1, 2, 3
)
SELECT table_name, key_column,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(count_if(k IS NOT NULL) AS BIGINT) AS distinct_keys,
       CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) AS BIGINT) AS null_keys,
       CAST(count_if(k IS NOT NULL AND n > 1) AS BIGINT) AS repeated_keys,
       CAST(sum(n) - any_value(d) AS BIGINT) AS exact_copies
FROM per_key GROUP BY 1, 2
