-- The ten unlabelled pairs of each county whose votes are closest to a tie.
WITH nodes AS (
    SELECT *, list_position(['addr_lev_ratio_score', 'buyer_lev_ratio_score',
                             'seller_lev_ratio_score', 'date_interval_match', 'date_exact_match'],
                            feature) AS place
    FROM saved_forests
    WHERE forest_name = 'production'
),
pairs AS (
    SELECT *,
       [if(NOT isnan(addr_lev_ratio_score), addr_lev_ratio_score, 1),
        if(NOT isnan(buyer_lev_ratio_score), buyer_lev_ratio_score, 1),
        if(NOT isnan(seller_lev_ratio_score), seller_lev_ratio_score, 1),
        coalesce(date_interval_match, 0),
        coalesce(date_exact_match, 0)] AS features
    FROM deed_pairs
    WINDOW deed_pair AS (PARTITION BY source_deed_id, target_deed_id)
    QUALIFY row_number() OVER (deed_pair ORDER BY scored_at DESC, pair_id DESC) = 1
        AND NOT bool_or(
            coalesce(apn_lev_ratio_score IN (0, 1), false)
            OR pair_id IN (SELECT pair_id FROM pair_predictions WHERE NOT isnan(label))
        ) OVER deed_pair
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
    SELECT pair_id, sum(node_class)::INT AS match_votes,
           abs(2 * sum(node_class) - count(*)) AS margin
    FROM depth_4 JOIN nodes USING (forest_name, tree_no, node_no)
    GROUP BY ALL
)
SELECT county_code,
       (row_number() OVER (PARTITION BY county_code ORDER BY margin, pair_id))::INT AS rank,
       pair_id, source_deed_id, target_deed_id, match_votes
FROM votes JOIN pairs USING (pair_id)
QUALIFY rank <= 10
