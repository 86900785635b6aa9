-- Long-form list entries packed back into one ordered array per campaign.
WITH r AS (
    SELECT compaign_id, pos - 1 AS list_pos, mailing_list[pos] AS contact_id
    FROM (SELECT compaign_id, mailing_list, unnest(range(1, len(mailing_list) + 1)) AS pos FROM compaigns
          WHERE len(mailing_list) > 0)
)
SELECT compaign_id, list(contact_id ORDER BY list_pos) AS mailing_list FROM r GROUP BY compaign_id
