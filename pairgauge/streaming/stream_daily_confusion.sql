-- Each model's distinct predictions per day, label and prediction.
SELECT model_name, predicted_at::DATE AS day, label, prediction,
       count(DISTINCT prediction_id) AS row_count
FROM pair_predictions
WHERE NOT isnan(label) AND NOT isnan(prediction)
GROUP BY ALL
