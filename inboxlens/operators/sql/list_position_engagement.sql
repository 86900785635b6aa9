WITH entries AS (
    SELECT compaign_id, unnest(mailing_list) AS contact_id, generate_subscripts(mailing_list, 1) - 1 AS position FROM compaigns
), places AS (
    SELECT compaign_id, contact_id, min(position) // 10 * 10 AS band_start
    FROM entries WHERE contact_id IS NOT NULL GROUP BY compaign_id, contact_id
)
SELECT band_start, count(DISTINCT (p.compaign_id, p.contact_id)) AS listed,
       count(*) FILTER (event_type = 'sent') AS total_sent, count(*) FILTER (event_type = 'html_open') AS total_opens,
       count(*) FILTER (event_type = 'click') AS total_clicks, count(*) FILTER (event_type = 'optout_click') AS total_optouts
FROM places p LEFT JOIN email_events e ON e.compaign_id = p.compaign_id AND e.contact_id = p.contact_id
GROUP BY band_start
