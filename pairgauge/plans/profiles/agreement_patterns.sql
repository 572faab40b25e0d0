-- Pairs, matches and non-matches per pattern of agreeing features.
WITH pair_values AS (
    SELECT * EXCLUDE (raw), if(isnan(raw), NULL, raw) AS value,
           (characteristic LIKE '%match')::DOUBLE AS hit_score
    FROM (SELECT *, apn_lev_ratio_score AS apn FROM deed_pairs)
    UNPIVOT INCLUDE NULLS (raw FOR characteristic IN (COLUMNS('^(addr|buyer|seller|date)_')))
),
patterns AS (
    SELECT pair_id, apn, string_agg(
        CASE WHEN value IS NULL THEN '?' WHEN value = hit_score THEN '1' ELSE '0' END, ''
        ORDER BY characteristic = 'date_exact_match', hit_score, characteristic
    ) AS pattern
    FROM pair_values
    GROUP BY ALL
)
SELECT pattern, count(*) AS pairs, count(*) FILTER (apn = 0) AS matches,
       count(*) FILTER (apn = 1) AS non_matches,
       matches / nullif(matches + non_matches, 0) AS match_share
FROM patterns
GROUP BY pattern
