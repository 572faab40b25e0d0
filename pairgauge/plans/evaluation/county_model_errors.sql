-- Each model's mistakes per county.
WITH judged AS (
    SELECT * FROM pair_predictions WHERE NOT isnan(label) AND NOT isnan(prediction)
),
counts AS (
    SELECT model_name, county_code, count(*) AS test_rows,
           count(*) FILTER (label <> prediction) AS wrong_rows,
           count(*) FILTER (label = 0 AND prediction = 1) AS false_matches,
           count(*) FILTER (label = 1 AND prediction = 0) AS missed_matches
    FROM judged LEFT JOIN deed_pairs USING (pair_id)
    GROUP BY ALL
)
SELECT *, wrong_rows / test_rows AS test_error,
       sum(wrong_rows) OVER model / sum(test_rows) OVER model AS model_error
FROM counts
WINDOW model AS (PARTITION BY model_name)
