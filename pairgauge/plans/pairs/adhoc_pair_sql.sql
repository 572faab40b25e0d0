-- The default question: per county, the matches among pairs with nearly the same address.
SELECT county_code, count(*) AS pairs, count(*) FILTER (apn_lev_ratio_score = 0) AS matches,
       matches / pairs AS match_share
FROM deed_pairs
WHERE addr_lev_ratio_score BETWEEN 0 AND 0.25
GROUP BY county_code
