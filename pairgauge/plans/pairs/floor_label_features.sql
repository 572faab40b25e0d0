-- Label and filled features of all pairs.
SELECT pair_id, coalesce(apn_lev_ratio_score = 0, false)::BIGINT AS label,
       [if(NOT isnan(addr_lev_ratio_score), addr_lev_ratio_score, 1),
        if(NOT isnan(buyer_lev_ratio_score), buyer_lev_ratio_score, 1),
        if(NOT isnan(seller_lev_ratio_score), seller_lev_ratio_score, 1),
        coalesce(date_interval_match, 0),
        coalesce(date_exact_match, 0)] AS features
FROM deed_pairs
