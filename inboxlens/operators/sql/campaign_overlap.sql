-- Pairs of campaigns with common mailing days and contacts.
WITH running AS (SELECT * FROM compaigns WHERE start_date <= end_date),
listed AS (SELECT DISTINCT compaign_id, unnest(mailing_list) AS contact_id FROM running),
known AS (SELECT * FROM listed WHERE contact_id IS NOT NULL),
sizes AS (SELECT compaign_id, count(*) AS n FROM known GROUP BY compaign_id),
shared AS (
    SELECT a.compaign_id, b.compaign_id AS other_id, count(*) AS shared_contacts
    FROM known a JOIN known b ON a.contact_id = b.contact_id AND a.compaign_id < b.compaign_id
    GROUP BY a.compaign_id, b.compaign_id
)
SELECT s.compaign_id, s.other_id,
       CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1 AS INTEGER) AS common_days,
       s.shared_contacts, s.shared_contacts / least(m.n, n.n) AS shared_share
FROM shared s
JOIN running a ON a.compaign_id = s.compaign_id JOIN running b ON b.compaign_id = s.other_id
JOIN sizes m ON m.compaign_id = s.compaign_id JOIN sizes n ON n.compaign_id = s.other_id
WHERE least(a.end_date, b.end_date) >= greatest(a.start_date, b.start_date)
