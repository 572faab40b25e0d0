-- The profile of the four scores.
WITH pair_values AS (
    SELECT * EXCLUDE (raw), if(isnan(raw), NULL, raw) AS value,
           (characteristic LIKE '%match')::DOUBLE AS hit_score
    FROM (SELECT *, apn_lev_ratio_score AS apn FROM deed_pairs)
    UNPIVOT INCLUDE NULLS (raw FOR characteristic IN (COLUMNS('score$')))
)
SELECT characteristic, hit_score, count(value) AS sample, min(value) AS min, max(value) AS max,
       avg(value) AS avg, avg(value) AS mean, stddev_samp(value) AS stddev,
       count(*) FILTER (value = hit_score) AS hits
FROM pair_values
GROUP BY ALL
