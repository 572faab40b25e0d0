-- The pairs with a hit, and the characteristics that hit.
WITH found AS (
    SELECT *, list_filter([
        CASE WHEN apn_lev_ratio_score = 0 THEN 'apn_lev_ratio_score' END,
        CASE WHEN addr_lev_ratio_score = 0 THEN 'addr_lev_ratio_score' END,
        CASE WHEN buyer_lev_ratio_score = 0 THEN 'buyer_lev_ratio_score' END,
        CASE WHEN seller_lev_ratio_score = 0 THEN 'seller_lev_ratio_score' END,
        CASE WHEN date_interval_match = 1 THEN 'date_interval_match' END,
        CASE WHEN date_exact_match = 1 THEN 'date_exact_match' END
    ], lambda name: name IS NOT NULL) AS hits
    FROM deed_pairs
)
SELECT pair_id, source_deed_id, target_deed_id, len(hits)::INT AS hit_count,
       array_to_string(hits, ',') AS hit_columns
FROM found
WHERE len(hits) > 0
