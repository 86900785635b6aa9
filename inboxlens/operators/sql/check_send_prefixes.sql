-- Per campaign day with sends: prefix check of the sent contacts and last-position check of the opt-out.
WITH ev AS (
    SELECT e.compaign_id, e.contact_id, e.event_type, CAST(timezone('UTC', e.event_date) AS DATE) AS date,
           list_position(c.mailing_list, e.contact_id) - 1 AS pos
    FROM email_events e JOIN compaigns c ON e.compaign_id = c.compaign_id
    WHERE e.contact_id IS NOT NULL AND e.event_date IS NOT NULL
), per_contact AS (
    SELECT compaign_id, date, contact_id, any_value(pos) AS pos,
           bool_or(event_type = 'sent') AS sent, bool_or(event_type = 'optout_click') AS opt
    FROM ev GROUP BY 1, 2, 3
), d AS (
    SELECT compaign_id, date,
           count_if(sent) AS sent_contacts,
           count_if(sent AND pos IS NOT NULL) AS listed,
           min(CASE WHEN sent THEN pos END) AS mn, max(CASE WHEN sent THEN pos END) AS mx,
           count_if(opt) AS optouts, max(CASE WHEN opt THEN pos END) AS opt_pos
    FROM per_contact GROUP BY 1, 2
)
SELECT compaign_id, date, CAST(sent_contacts AS BIGINT) AS sent_contacts,
       coalesce(listed = sent_contacts AND mn = 0 AND mx = sent_contacts - 1, false) AS is_prefix,
       CAST(optouts AS BIGINT) AS optouts,
       (optouts = 0 OR (optouts = 1 AND coalesce(opt_pos = mx, false))) AS optout_last
FROM d WHERE sent_contacts > 0
