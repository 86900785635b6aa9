-- Columns of the published event table with their declared types and comments.
SELECT * FROM (VALUES
    ('event_id', 'string', 'Event identifier'),
    ('compaign_id', 'bigint', 'Campaign the event belongs to'),
    ('contact_id', 'bigint', 'Recipient the event concerns'),
    ('event_type', 'string', 'Kind of event such as sent, delivered, html_open or click'),
    ('event_date', 'timestamp', 'When the event happened'),
    ('metadata', 'map<string,string>', 'Extra key-value details; target and cta for clicks')
) AS t(col_name, data_type, comment)
