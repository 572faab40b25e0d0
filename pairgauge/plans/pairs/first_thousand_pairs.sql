-- The thousand pairs with the smallest ids, labelled.
SELECT pair_id, (row_number() OVER (ORDER BY pair_id))::INT AS position,
       coalesce(apn_lev_ratio_score = 0, false)::BIGINT AS label,
       COLUMNS('^(addr|buyer|seller|date)_')
FROM deed_pairs
QUALIFY position <= 1000
