-- How every two models compare on the pairs that both judged.
WITH judged AS (
    SELECT * FROM pair_predictions WHERE NOT isnan(label) AND NOT isnan(prediction)
),
latest AS (
    SELECT model_name, pair_id, prediction, prediction = label AS is_right
    FROM judged
    QUALIFY row_number() OVER (
        PARTITION BY model_name, pair_id ORDER BY predicted_at DESC, prediction_id DESC
    ) = 1
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_pairs,
       count(*) FILTER (a.prediction <> b.prediction) AS disagreements,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong
FROM latest AS a JOIN latest AS b ON a.pair_id = b.pair_id AND a.model_name < b.model_name
GROUP BY ALL
