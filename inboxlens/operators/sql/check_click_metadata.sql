-- Per campaign: click metadata completeness and metadata on non-click rows.
SELECT compaign_id,
       CAST(count_if(event_type = 'click') AS BIGINT) AS clicks,
       CAST(count_if(event_type = 'click' AND metadata['target'] IS NULL) AS BIGINT) AS clicks_without_target,
       CAST(count_if(event_type = 'click' AND metadata['cta'] IS NULL) AS BIGINT) AS clicks_without_cta,
       CAST(count(DISTINCT CASE WHEN event_type = 'click' THEN metadata['target'] END) AS BIGINT) AS distinct_targets,
       CAST(count(DISTINCT CASE WHEN event_type = 'click' THEN metadata['cta'] END) AS BIGINT) AS distinct_ctas,
       CAST(count_if(NOT coalesce(event_type = 'click', false) AND metadata IS NOT NULL AND cardinality(metadata) > 0) AS BIGINT) AS other_with_metadata
FROM email_events WHERE compaign_id IS NOT NULL
GROUP BY compaign_id
