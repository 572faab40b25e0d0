-- The counts and rates of each model and label.
WITH judged AS (
    SELECT * FROM pair_predictions WHERE NOT isnan(label) AND NOT isnan(prediction)
),
counts AS (
    SELECT model_name, label, count(*) FILTER (label = prediction) AS tp, count(*) AS actual,
           sum(count(*)) OVER (PARTITION BY model_name) AS total
    FROM judged
    GROUP BY model_name, label
),
predictions AS (
    SELECT model_name, prediction AS label, count(*) AS times FROM judged GROUP BY ALL
),
rates AS (
    SELECT counts.*, coalesce(times, 0) AS predicted, coalesce(tp / times, 0) AS precision,
           tp / actual AS recall, 2 * tp / (actual + predicted) AS f1,
           coalesce((predicted - tp) / nullif(total - actual, 0), 'NaN'::DOUBLE) AS fpr
    FROM counts LEFT JOIN predictions USING (model_name, label)
)
SELECT model_name, label, tp, actual, predicted, precision, recall, fpr, f1
FROM rates
