-- Complaints and distinct complainants per campaign and complaint type.
WITH items AS (SELECT compaign_id, contact_id, unnest(complaint_type) AS complaint_type FROM issues)
SELECT compaign_id, complaint_type,
       CAST(count(*) AS BIGINT) AS complaints,
       CAST(count(DISTINCT contact_id) AS BIGINT) AS distinct_contacts
FROM items WHERE complaint_type IS NOT NULL
GROUP BY compaign_id, complaint_type
