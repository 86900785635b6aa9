-- Per campaign: list size, distinct and repeated entries, unknown contacts, cost and date sanity.
WITH r AS (
    SELECT DISTINCT compaign_id, unnest(mailing_list) AS contact_id FROM compaigns
), u AS (
    SELECT compaign_id, count(*) AS unknown_contacts FROM r
    WHERE contact_id IS NOT NULL AND contact_id NOT IN (SELECT contact_id FROM contacts WHERE contact_id IS NOT NULL)
    GROUP BY compaign_id
)
SELECT c.compaign_id,
       CAST(coalesce(len(c.mailing_list), 0) AS INTEGER) AS list_size,
       CAST(coalesce(len(list_distinct(c.mailing_list)), 0) AS INTEGER) AS distinct_contacts,
       CAST(coalesce(len(c.mailing_list), 0) - coalesce(len(list_distinct(c.mailing_list)), 0) AS INTEGER) AS repeats,
       CAST(coalesce(u.unknown_contacts, 0) AS INTEGER) AS unknown_contacts,
       CASE WHEN c.cost IS NULL THEN NULL
            ELSE abs(c.cost - floor(coalesce(len(c.mailing_list), 0) * 4.2 * 100.0 + 0.5) / 100.0) < 1e-6 END AS cost_ok,
       coalesce(c.start_date > c.end_date, true) AS bad_dates
FROM compaigns c LEFT JOIN u USING (compaign_id)
