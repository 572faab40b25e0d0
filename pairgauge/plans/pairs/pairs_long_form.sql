-- One row per pair and present value.
WITH pair_values AS (
    SELECT * EXCLUDE (raw), if(isnan(raw), NULL, raw) AS value,
           (characteristic LIKE '%match')::DOUBLE AS hit_score
    FROM (SELECT *, apn_lev_ratio_score AS apn FROM deed_pairs)
    UNPIVOT INCLUDE NULLS (raw FOR characteristic IN (COLUMNS('score$|match$')))
)
SELECT pair_id, characteristic, value, value = hit_score AS is_hit
FROM pair_values
WHERE value IS NOT NULL
