-- Label and filled features of each spec's unambiguous pairs.
WITH pair_values AS (
    SELECT * EXCLUDE (raw), if(isnan(raw), NULL, raw) AS value,
           (characteristic LIKE '%match')::DOUBLE AS hit_score
    FROM (SELECT *, apn_lev_ratio_score AS apn FROM deed_pairs)
    UNPIVOT INCLUDE NULLS (raw FOR characteristic IN (COLUMNS('score$|match$')))
)
SELECT spec_name, pair_id,
       (max(value = spec.hit_score) FILTER (ordinal = 0))::DOUBLE AS label,
       list(coalesce(value, fill_value) ORDER BY ordinal) FILTER (ordinal <> 0) AS features
FROM pair_values JOIN linkage_specs AS spec USING (characteristic)
GROUP BY spec_name, pair_id
HAVING max(value) FILTER (ordinal = 0) IN (0, 1)
