-- Every event once, with plain type names and the first problem that keeps it from use.
WITH once AS (
    SELECT event_id, any_value(compaign_id) AS compaign_id, any_value(contact_id) AS contact_id,
           lower(trim(any_value(event_type), E' \t\r\n')) AS event_type, any_value(event_date) AS event_date,
           coalesce(any_value(metadata), MAP {}::MAP(VARCHAR, VARCHAR)) AS metadata
    FROM email_events GROUP BY event_id
)
SELECT *, CASE
    WHEN event_type NOT IN ('sent', 'delivered', 'spam', 'html_open', 'optout_click', 'click') THEN 'type'
    WHEN compaign_id IS NULL OR contact_id IS NULL OR event_date IS NULL THEN 'missing'
    WHEN compaign_id NOT IN (SELECT compaign_id FROM compaigns) THEN 'campaign'
    WHEN contact_id NOT IN (SELECT contact_id FROM contacts) THEN 'contact' END AS problem
FROM once
