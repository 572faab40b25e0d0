-- The profile of each county, each state and the whole.
WITH pair_values AS (
    SELECT * EXCLUDE (raw), if(isnan(raw), NULL, raw) AS value,
           (characteristic LIKE '%match')::DOUBLE AS hit_score
    FROM (SELECT *, apn_lev_ratio_score AS apn FROM deed_pairs)
    UNPIVOT INCLUDE NULLS (raw FOR characteristic IN (COLUMNS('score$|match$')))
),
placed AS (
    SELECT coalesce(counties.state_code, 'unknown') AS state,
           coalesce(counties.county_code, 'unknown') AS county, characteristic, value, hit_score
    FROM pair_values LEFT JOIN counties ON pair_values.county_code = counties.county_code
)
SELECT CASE grouping(state, county) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'total' END
           AS level,
       coalesce(state, 'all') AS state_code, coalesce(county, 'all') AS county_code,
       characteristic, count(*) AS pairs,
       count(value) AS sample, min(value) AS min, max(value) AS max, avg(value) AS avg,
       stddev_samp(value) AS stddev, count(*) FILTER (value = hit_score) AS hits
FROM placed
GROUP BY characteristic, ROLLUP (state, county)
