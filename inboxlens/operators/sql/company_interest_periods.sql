WITH clicks AS (
    SELECT DISTINCT event_id, prospect_id, contact_id, compaign_id, event_date
    FROM email_events JOIN contacts USING (contact_id) WHERE event_type = 'click' AND event_date IS NOT NULL
), marked AS (
    SELECT *, coalesce(event_date - lag(event_date) OVER w > INTERVAL 168 HOURS, true) AS begins
    FROM clicks WINDOW w AS (PARTITION BY prospect_id ORDER BY event_date, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY prospect_id ORDER BY event_date, event_id ROWS UNBOUNDED PRECEDING) AS period FROM marked
)
SELECT prospect_id, min(event_date), max(event_date), count(*), count(DISTINCT contact_id), count(DISTINCT compaign_id)
FROM numbered GROUP BY prospect_id, period
