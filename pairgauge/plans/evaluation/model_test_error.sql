-- Each model's test error and accuracy.
SELECT model_name, count(*) FILTER (is_judged) AS test_rows,
       count(*) - test_rows AS skipped_rows,
       count(*) FILTER (is_judged AND label <> prediction) AS wrong_rows,
       coalesce(wrong_rows / nullif(test_rows, 0), 'NaN'::DOUBLE) AS test_error,
       coalesce((test_rows - wrong_rows) / nullif(test_rows, 0), 'NaN'::DOUBLE) AS accuracy
FROM (SELECT *, NOT isnan(label) AND NOT isnan(prediction) AS is_judged FROM pair_predictions)
GROUP BY model_name
