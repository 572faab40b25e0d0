-- Each pair's impossible and missing values.
WITH checked AS (
    SELECT pair_id,
           concat_ws(',',
               if(apn_lev_ratio_score NOT BETWEEN 0 AND 1, 'apn_lev_ratio_score', NULL),
               if(addr_lev_ratio_score NOT BETWEEN 0 AND 1, 'addr_lev_ratio_score', NULL),
               if(buyer_lev_ratio_score NOT BETWEEN 0 AND 1, 'buyer_lev_ratio_score', NULL),
               if(seller_lev_ratio_score NOT BETWEEN 0 AND 1, 'seller_lev_ratio_score', NULL),
               if(date_interval_match NOT IN (0, 1), 'date_interval_match', NULL),
               if(date_exact_match NOT IN (0, 1), 'date_exact_match', NULL)
           ) AS bad_columns,
           6 - list_count([*COLUMNS('score$|match$')]) AS missing_values
    FROM deed_pairs
)
SELECT pair_id, CASE WHEN bad_columns = '' THEN 'accepted' ELSE 'quarantined' END AS status,
       bad_columns, missing_values::INT AS missing_values
FROM checked
