-- The compact forest's matches that are the best of both their deeds.
WITH nodes AS (
    SELECT *, list_position(['addr_lev_ratio_score', 'buyer_lev_ratio_score',
                             'seller_lev_ratio_score', 'date_interval_match', 'date_exact_match'],
                            feature) AS place
    FROM saved_forests
    WHERE forest_name = 'compact'
),
pairs AS (
    SELECT *,
       [if(NOT isnan(addr_lev_ratio_score), addr_lev_ratio_score, 1),
        if(NOT isnan(buyer_lev_ratio_score), buyer_lev_ratio_score, 1),
        if(NOT isnan(seller_lev_ratio_score), seller_lev_ratio_score, 1),
        coalesce(date_interval_match, 0),
        coalesce(date_exact_match, 0)] AS features
    FROM deed_pairs
    QUALIFY row_number() OVER (
        PARTITION BY source_deed_id, target_deed_id ORDER BY scored_at DESC, pair_id DESC
    ) = 1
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
votes AS (
    SELECT forest_name, pair_id, sum(node_class)::INT AS match_votes, avg(node_class) AS vote_share
    FROM depth_4 JOIN nodes USING (forest_name, tree_no, node_no)
    GROUP BY ALL
)
SELECT source_deed_id, target_deed_id, pair_id, match_votes
FROM votes JOIN pairs USING (pair_id)
WHERE vote_share > 0.5
QUALIFY row_number() OVER (PARTITION BY source_deed_id ORDER BY match_votes DESC, pair_id) = 1
    AND row_number() OVER (PARTITION BY target_deed_id ORDER BY match_votes DESC, pair_id) = 1
