-- The profile of all scores up to each day.
WITH pair_values AS (
    SELECT * EXCLUDE (raw), if(isnan(raw), NULL, raw) AS value,
           (characteristic LIKE '%match')::DOUBLE AS hit_score
    FROM (SELECT *, apn_lev_ratio_score AS apn FROM deed_pairs)
    UNPIVOT INCLUDE NULLS (raw FOR characteristic IN (COLUMNS('score$')))
)
SELECT scored_at::DATE AS day, characteristic, count(value) OVER so_far AS sample,
       count(*) FILTER (value = 0) OVER so_far AS hits,
       min(value) OVER so_far AS min, max(value) OVER so_far AS max,
       avg(value) OVER so_far AS avg, stddev_samp(value) OVER so_far AS stddev
FROM pair_values
WINDOW so_far AS (PARTITION BY characteristic ORDER BY scored_at::DATE)
QUALIFY row_number() OVER (PARTITION BY characteristic, scored_at::DATE) = 1
