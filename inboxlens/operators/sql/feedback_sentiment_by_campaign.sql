-- Share of replies by the sign of their positive words less their negative words.
WITH replies AS (
    SELECT compaign_id, regexp_extract_all(lower(feedbacks), '[\p{L}\p{M}]+') AS words
    FROM feedbacks WHERE compaign_id IS NOT NULL AND regexp_matches(feedbacks, '[^ \t\r\n]')
), scored AS (
    SELECT compaign_id,
           len(list_filter(words, lambda w: w IN ('good', 'great', 'clear', 'useful', 'loved', 'super', 'buena', 'merci')))
         - len(list_filter(words, lambda w: w IN ('bad', 'poor', 'broken', 'never', 'too', 'above', 'demasiados', 'pas'))) AS score
    FROM replies
)
SELECT compaign_id, count(*) AS replies, count(*) FILTER (score > 0) / count(*) AS positive_share,
       count(*) FILTER (score = 0) / count(*) AS neutral_share, count(*) FILTER (score < 0) / count(*) AS negative_share
FROM scored GROUP BY compaign_id
