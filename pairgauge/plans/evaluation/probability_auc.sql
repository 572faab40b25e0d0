-- Each model's area under the ROC curve, from the mean ranks of its positives.
WITH usable AS (
    SELECT * FROM pair_predictions WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1
),
ranked AS (
    SELECT *, (rank() OVER by_probability + count(*) OVER by_probability) / 2 AS mean_rank
    FROM usable
    WINDOW by_probability AS (PARTITION BY model_name ORDER BY probability)
)
SELECT model_name, count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (label = 0) AS negatives,
       (sum(mean_rank * label) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY model_name
