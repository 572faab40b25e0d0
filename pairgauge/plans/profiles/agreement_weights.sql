-- Each feature's outcomes among matches and non-matches, and the log ratio of their shares.
WITH features AS (
    SELECT apn_lev_ratio_score = 0 AS is_match,
           unnest(['addr_lev_ratio_score', 'buyer_lev_ratio_score', 'seller_lev_ratio_score',
                   'date_interval_match', 'date_exact_match']) AS feature,
           unnest([addr_lev_ratio_score, buyer_lev_ratio_score, seller_lev_ratio_score,
                   date_interval_match, date_exact_match]) AS value,
           unnest([0, 0, 0, 1, 1]) AS hit_score
    FROM deed_pairs
    WHERE apn_lev_ratio_score IN (0, 1)
),
counts AS (
    SELECT feature,
           CASE WHEN value = hit_score THEN 'agrees'
                WHEN NOT isnan(value) THEN 'differs'
                ELSE 'missing' END AS outcome,
           count(*) FILTER (is_match) AS matches,
           count(*) FILTER (NOT is_match) AS non_matches
    FROM features
    GROUP BY ALL
),
shares AS (
    SELECT *,
           matches / nullif(sum(matches) OVER (PARTITION BY feature), 0) AS m_probability,
           non_matches / nullif(sum(non_matches) OVER (PARTITION BY feature), 0) AS u_probability
    FROM counts
)
SELECT *, log2(nullif(m_probability, 0) / nullif(u_probability, 0)) AS weight
FROM shares
