-- The pairs that reach each leaf, from walking every tree with every pair.
WITH nodes AS (
    SELECT *, list_position(['addr_lev_ratio_score', 'buyer_lev_ratio_score',
                             'seller_lev_ratio_score', 'date_interval_match', 'date_exact_match'],
                            feature) AS place
    FROM saved_forests
),
pairs AS (
    SELECT *,
       [if(NOT isnan(addr_lev_ratio_score), addr_lev_ratio_score, 1),
        if(NOT isnan(buyer_lev_ratio_score), buyer_lev_ratio_score, 1),
        if(NOT isnan(seller_lev_ratio_score), seller_lev_ratio_score, 1),
        coalesce(date_interval_match, 0),
        coalesce(date_exact_match, 0)] AS features
    FROM deed_pairs
    WHERE apn_lev_ratio_score IN (0, 1)
),
depth_0 AS (
    SELECT pair_id, features, forest_name, tree_no, node_no FROM pairs JOIN nodes ON node_no = 1
),
depth_1 AS (
    SELECT pair_id, features, forest_name, tree_no,
           if(place IS NULL, node_no, 2 * node_no + if(features[place] <= threshold, 0, 1))
               AS node_no
    FROM depth_0 JOIN nodes USING (forest_name, tree_no, node_no)
),
depth_2 AS (
    SELECT pair_id, features, forest_name, tree_no,
           if(place IS NULL, node_no, 2 * node_no + if(features[place] <= threshold, 0, 1))
               AS node_no
    FROM depth_1 JOIN nodes USING (forest_name, tree_no, node_no)
),
depth_3 AS (
    SELECT pair_id, features, forest_name, tree_no,
           if(place IS NULL, node_no, 2 * node_no + if(features[place] <= threshold, 0, 1))
               AS node_no
    FROM depth_2 JOIN nodes USING (forest_name, tree_no, node_no)
),
depth_4 AS (
    SELECT pair_id, features, forest_name, tree_no,
           if(place IS NULL, node_no, 2 * node_no + if(features[place] <= threshold, 0, 1))
               AS node_no
    FROM depth_3 JOIN nodes USING (forest_name, tree_no, node_no)
),
reached AS (
    SELECT forest_name, tree_no, node_no, count(*) AS pairs,
           count(*) FILTER (apn_lev_ratio_score = 0) AS matches
    FROM depth_4 JOIN pairs USING (pair_id)
    GROUP BY ALL
)
SELECT forest_name, tree_no, node_no, floor(log2(node_no))::INT AS depth, node_class,
       coalesce(pairs, 0) AS row_count, coalesce(matches, 0) AS match_rows,
       matches / pairs AS match_share
FROM nodes LEFT JOIN reached USING (forest_name, tree_no, node_no)
WHERE feature IS NULL
