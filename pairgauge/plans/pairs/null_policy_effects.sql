-- The features of the unambiguous pairs after each null policy.
WITH pair_values AS (
    SELECT * EXCLUDE (raw), if(isnan(raw), NULL, raw) AS value,
           (characteristic LIKE '%match')::DOUBLE AS hit_score
    FROM (SELECT *, apn_lev_ratio_score AS apn FROM deed_pairs)
    UNPIVOT INCLUDE NULLS (raw FOR characteristic IN (COLUMNS('^(addr|buyer|seller|date)_')))
),
treated AS (
    SELECT 'zero' AS policy, *, coalesce(value, 0) AS used FROM pair_values
    UNION ALL
    SELECT 'one', *, coalesce(value, 1 - hit_score) FROM pair_values
    UNION ALL
    SELECT 'drop', *, value FROM pair_values QUALIFY count(value) OVER (PARTITION BY pair_id) = 5
)
SELECT policy, 1 - apn AS label, characteristic AS feature, count(*) AS row_count,
       count(*) - count(value) AS filled, avg(used) AS avg,
       count(*) FILTER (used = hit_score) AS hits
FROM treated
WHERE apn IN (0, 1)
GROUP BY ALL
