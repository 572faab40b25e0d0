-- Each model's confusion matrix over its actual labels.
WITH judged AS (
    SELECT * FROM pair_predictions WHERE NOT isnan(label) AND NOT isnan(prediction)
),
label_sets AS (SELECT DISTINCT model_name, label FROM judged),
matrix AS (
    SELECT a.model_name, a.label, b.label AS prediction, count(judged.label) AS row_count
    FROM label_sets AS a JOIN label_sets AS b USING (model_name)
    LEFT JOIN judged ON (judged.model_name, judged.label, judged.prediction)
                      = (a.model_name, a.label, b.label)
    GROUP BY ALL
)
SELECT model_name, label, prediction,
       (dense_rank() OVER (PARTITION BY model_name ORDER BY label) - 1)::INT AS row_index,
       (dense_rank() OVER (PARTITION BY model_name ORDER BY prediction) - 1)::INT AS column_index,
       row_count
FROM matrix
