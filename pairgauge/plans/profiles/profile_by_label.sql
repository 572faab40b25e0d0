-- The features' profile and median for each kind of label.
WITH pair_values AS (
    SELECT * EXCLUDE (raw), if(isnan(raw), NULL, raw) AS value,
           (characteristic LIKE '%match')::DOUBLE AS hit_score
    FROM (SELECT *, apn_lev_ratio_score AS apn FROM deed_pairs)
    UNPIVOT INCLUDE NULLS (raw FOR characteristic IN (COLUMNS('^(addr|buyer|seller|date)_')))
)
SELECT CASE WHEN apn = 0 THEN 'match' WHEN apn = 1 THEN 'non_match'
            WHEN apn IS NULL OR isnan(apn) THEN 'missing' ELSE 'ambiguous' END AS label_group,
       characteristic AS feature, count(*) AS pairs, count(value) AS sample, avg(value) AS avg,
       median(value) AS median, stddev_samp(value) AS stddev,
       count(*) FILTER (value = hit_score) AS hits
FROM pair_values
GROUP BY ALL
