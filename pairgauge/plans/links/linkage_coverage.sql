-- All, eligible, paired and matched deeds per county and provider.
WITH ends AS (
    SELECT unnest([source_deed_id, target_deed_id]) AS deed_id, apn_lev_ratio_score FROM deed_pairs
),
marked AS (
    SELECT *, trim(apn, ' ') <> '' AS is_eligible,
           deed_id IN (SELECT deed_id FROM ends) AS is_paired,
           deed_id IN (SELECT deed_id FROM ends WHERE apn_lev_ratio_score = 0) AS is_matched
    FROM deeds
)
SELECT county_code, provider, count(*) AS population,
       count(*) FILTER (is_eligible) AS eligible_population,
       count(*) FILTER (is_eligible AND is_paired) AS paired,
       count(*) FILTER (is_eligible AND is_matched) AS matched,
       count(*) FILTER (is_eligible AND is_matched) / nullif(eligible_population, 0) AS match_rate
FROM marked
GROUP BY county_code, provider
