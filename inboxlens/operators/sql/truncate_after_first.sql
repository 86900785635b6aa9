-- Per (campaign, UTC day): rows up to and including the first opt-out in (time, id) order.
WITH ev AS (
    SELECT *, CAST(timezone('UTC', event_date) AS DATE) AS d
    FROM email_events WHERE compaign_id IS NOT NULL AND event_date IS NOT NULL
), f AS (
    SELECT compaign_id, d, min(event_date) AS fd FROM ev WHERE event_type = 'optout_click' GROUP BY 1, 2
), f2 AS (
    SELECT f.compaign_id, f.d, f.fd, min(ev.event_id) AS fid
    FROM f JOIN ev ON ev.compaign_id = f.compaign_id AND ev.d = f.d AND ev.event_date = f.fd
                   AND ev.event_type = 'optout_click'
    GROUP BY 1, 2, 3
)
SELECT ev.event_id, ev.compaign_id, ev.contact_id, ev.event_type, ev.event_date, ev.metadata
FROM ev LEFT JOIN f2 ON ev.compaign_id = f2.compaign_id AND ev.d = f2.d
WHERE f2.fd IS NULL OR ev.event_date < f2.fd OR (ev.event_date = f2.fd AND ev.event_id <= f2.fid)
