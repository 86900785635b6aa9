-- Per campaign: events outside its dates, undated events and events to contacts not on its list.
WITH ev AS (
    SELECT e.compaign_id, e.contact_id, e.event_date, c.start_date, c.end_date,
           CAST(timezone('UTC', e.event_date) AS DATE) AS day,
           list_contains(c.mailing_list, e.contact_id) AS listed
    FROM email_events e JOIN compaigns c ON e.compaign_id = c.compaign_id
)
SELECT compaign_id,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count_if(event_date IS NOT NULL AND (day < start_date OR (end_date IS NOT NULL AND day > end_date))) AS BIGINT) AS outside_window,
       CAST(count_if(event_date IS NULL) AS BIGINT) AS null_dates,
       CAST(count_if(contact_id IS NOT NULL AND NOT coalesce(listed, false)) AS BIGINT) AS off_list,
       CAST(count_if(contact_id IS NULL) AS BIGINT) AS null_contacts
FROM ev GROUP BY compaign_id
