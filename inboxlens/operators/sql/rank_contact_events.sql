-- Every event with its time rank inside (event type, campaign, contact); ties ordered by event_id.
SELECT event_id, compaign_id, contact_id, event_type, event_date, metadata,
       CAST(row_number() OVER (PARTITION BY event_type, compaign_id, contact_id
                               ORDER BY event_date NULLS FIRST, event_id NULLS FIRST) AS INTEGER) AS contact_rn
FROM email_events
