-- Each deed's group, from listing every deed that it can reach.
WITH RECURSIVE links AS (
    SELECT unnest([source_deed_id, target_deed_id]) AS near,
           unnest([target_deed_id, source_deed_id]) AS far
    FROM deed_pairs
    WHERE (apn_lev_ratio_score = 0 OR addr_lev_ratio_score = 0)
      AND source_deed_id IN (SELECT deed_id FROM deeds)
      AND target_deed_id IN (SELECT deed_id FROM deeds)
),
reach AS (
    SELECT deed_id AS start, deed_id FROM deeds
    UNION
    SELECT start, far FROM reach JOIN links ON near = deed_id
)
SELECT start AS deed_id, min(deeds.deed_id) AS group_deed_id, count(*) AS num_records,
       count(DISTINCT nullif(trim(apn, ' '), '')) AS num_parcels
FROM reach JOIN deeds USING (deed_id)
GROUP BY start
