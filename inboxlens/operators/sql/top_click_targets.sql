-- The three most clicked targets per campaign, ties to the smaller target.
WITH c AS (
    SELECT compaign_id, metadata['target'] AS target, count(*) AS clicks
    FROM email_events
    WHERE event_type = 'click' AND compaign_id IS NOT NULL AND metadata['target'] IS NOT NULL
    GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY compaign_id ORDER BY clicks DESC, target ASC) AS rank FROM c
)
SELECT compaign_id, CAST(rank AS INTEGER) AS rank, target, CAST(clicks AS BIGINT) AS clicks FROM r WHERE rank <= 3
