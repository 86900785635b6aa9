-- Conformed events: the input rows with the declared columns in declared order.
SELECT event_id, compaign_id, contact_id, event_type, event_date, metadata FROM email_events
