-- The outcomes of each feature's hit as a match rule.
WITH pair_values AS (
    SELECT * EXCLUDE (raw), if(isnan(raw), NULL, raw) AS value,
           (characteristic LIKE '%match')::DOUBLE AS hit_score
    FROM (SELECT *, apn_lev_ratio_score AS apn FROM deed_pairs)
    UNPIVOT INCLUDE NULLS (raw FOR characteristic IN (COLUMNS('^(addr|buyer|seller|date)_')))
)
SELECT characteristic AS feature,
       count(*) FILTER (value = hit_score AND apn = 0) AS tp,
       count(*) FILTER (value = hit_score AND apn = 1) AS fp,
       count(*) FILTER (value IS DISTINCT FROM hit_score AND apn = 0) AS fn,
       count(*) FILTER (value IS DISTINCT FROM hit_score AND apn = 1) AS tn,
       coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM pair_values
GROUP BY characteristic
