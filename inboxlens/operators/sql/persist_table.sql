-- The published event table holds exactly the input rows.
SELECT event_id, compaign_id, contact_id, event_type, event_date, metadata FROM email_events
