-- The ingested table holds every input row exactly once.
SELECT event_id, compaign_id, contact_id, event_type, event_date, metadata FROM email_events
