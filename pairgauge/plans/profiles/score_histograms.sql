-- Each score's counts in 32 equal bins.
WITH pair_values AS (
    SELECT * EXCLUDE (raw), if(isnan(raw), NULL, raw) AS value,
           (characteristic LIKE '%match')::DOUBLE AS hit_score
    FROM (SELECT *, apn_lev_ratio_score AS apn FROM deed_pairs)
    UNPIVOT INCLUDE NULLS (raw FOR characteristic IN (COLUMNS('score$')))
),
bins AS (
    SELECT field || '_lev_ratio_score' AS characteristic, unnest(range(32))::INT AS bin
    FROM (VALUES ('apn'), ('addr'), ('buyer'), ('seller')) AS fields(field)
),
counts AS (
    SELECT bins.characteristic, bin, count(value) AS pairs, count(*) FILTER (apn = 0) AS matches,
           count(*) FILTER (apn = 1) AS non_matches
    FROM bins LEFT JOIN pair_values
        ON bins.characteristic = pair_values.characteristic
        AND bin = CASE WHEN value = 1 THEN 31 ELSE floor(value * 32) END
    GROUP BY ALL
)
SELECT *, sum(pairs) OVER (score ORDER BY bin) / nullif(sum(pairs) OVER score, 0)
              AS cumulative_share
FROM counts
WINDOW score AS (PARTITION BY characteristic)
