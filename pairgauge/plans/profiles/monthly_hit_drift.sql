-- Each month's hit rates beside those of the months before.
WITH pair_values AS (
    SELECT * EXCLUDE (raw), if(isnan(raw), NULL, raw) AS value,
           (characteristic LIKE '%match')::DOUBLE AS hit_score
    FROM (SELECT *, apn_lev_ratio_score AS apn FROM deed_pairs)
    UNPIVOT INCLUDE NULLS (raw FOR characteristic IN (COLUMNS('score$|match$')))
),
months AS (
    SELECT date_trunc('month', scored_at)::DATE AS month, characteristic, count(*) AS pairs,
           count(value) AS sample, count(*) FILTER (value = hit_score) AS hits
    FROM pair_values
    GROUP BY ALL
)
SELECT month, characteristic, sample, hits, hits / nullif(sample, 0) AS hit_rate,
       (pairs - sample) / pairs AS missing_rate,
       sum(hits) OVER earlier / nullif(sum(sample) OVER earlier, 0) AS earlier_hit_rate
FROM months
WINDOW earlier AS (
    PARTITION BY characteristic ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
