-- The profile of each spec's characteristics.
WITH pair_values AS (
    SELECT * EXCLUDE (raw), if(isnan(raw), NULL, raw) AS value,
           (characteristic LIKE '%match')::DOUBLE AS hit_score
    FROM (SELECT *, apn_lev_ratio_score AS apn FROM deed_pairs)
    UNPIVOT INCLUDE NULLS (raw FOR characteristic IN (COLUMNS('score$|match$')))
)
SELECT spec_name, ordinal, characteristic, hit_score,
       count(value) AS sample, min(value) AS min, max(value) AS max, avg(value) AS avg,
       stddev_samp(value) AS stddev, count(*) FILTER (value = hit_score) AS hits
FROM linkage_specs LEFT JOIN (SELECT characteristic, value FROM pair_values) USING (characteristic)
GROUP BY ALL
