-- The first and the latest value of each characteristic, for the deed pairs with several rows.
WITH long_form AS (
    SELECT source_deed_id, target_deed_id, scored_at, pair_id,
           unnest(['apn_lev_ratio_score', 'addr_lev_ratio_score', 'buyer_lev_ratio_score',
                   'seller_lev_ratio_score', 'date_interval_match', 'date_exact_match'])
               AS characteristic,
           unnest([apn_lev_ratio_score, addr_lev_ratio_score, buyer_lev_ratio_score,
                   seller_lev_ratio_score, date_interval_match, date_exact_match]) AS value,
           unnest([0, 0, 0, 0, 1, 1]) AS hit_score
    FROM deed_pairs
),
histories AS (
    SELECT source_deed_id, target_deed_id, characteristic, hit_score,
           list(if(isnan(value), NULL, value) ORDER BY scored_at, pair_id) AS history
    FROM long_form
    GROUP BY ALL
),
ends AS (
    SELECT characteristic, hit_score, len(history) > 1 AS is_rescored,
           history[1] AS earliest, history[-1] AS latest
    FROM histories
)
SELECT characteristic,
       count(*) FILTER (is_rescored) AS rescored_pairs,
       count(*) FILTER (earliest IS DISTINCT FROM latest) AS changed,
       count(*) FILTER (earliest IS DISTINCT FROM hit_score AND latest = hit_score) AS gained_hits,
       count(*) FILTER (earliest = hit_score AND latest IS DISTINCT FROM hit_score) AS lost_hits,
       avg(latest - earliest) FILTER (is_rescored) AS mean_shift
FROM ends
GROUP BY characteristic
