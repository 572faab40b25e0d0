-- The labelled pairs whose features say otherwise.
WITH pair_values AS (
    SELECT * EXCLUDE (raw), if(isnan(raw), NULL, raw) AS value,
           (characteristic LIKE '%match')::DOUBLE AS hit_score
    FROM (SELECT *, apn_lev_ratio_score AS apn FROM deed_pairs)
    UNPIVOT INCLUDE NULLS (raw FOR characteristic IN (COLUMNS('^(addr|buyer|seller|date)_')))
),
counted AS (
    SELECT pair_id, source_deed_id, target_deed_id, apn AS apn_score,
           (count(*) FILTER (value = hit_score))::INT AS feature_hits
    FROM pair_values
    GROUP BY ALL
)
SELECT pair_id,
       CASE WHEN apn_score = 1 THEN 'doubtful_non_match' ELSE 'doubtful_match' END AS conflict,
       feature_hits, source.apn AS source_apn, target.apn AS target_apn,
       source.address AS source_address, target.address AS target_address
FROM counted
LEFT JOIN deeds AS source ON source.deed_id = source_deed_id
LEFT JOIN deeds AS target ON target.deed_id = target_deed_id
WHERE (apn_score = 1 AND feature_hits >= 3) OR (apn_score = 0 AND feature_hits = 0)
