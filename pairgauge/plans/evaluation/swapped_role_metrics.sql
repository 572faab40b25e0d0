-- Each model's weighted rates with the roles as they are and exchanged.
WITH both_roles AS (
    SELECT model_name, 'correct' AS roles, label, prediction FROM pair_predictions
    UNION ALL
    SELECT model_name, 'swapped', prediction, label FROM pair_predictions
),
judged AS (SELECT * FROM both_roles WHERE NOT isnan(label) AND NOT isnan(prediction)),
counts AS (
    SELECT model_name, roles, label, count(*) FILTER (label = prediction) AS tp, count(*) AS actual,
           sum(count(*)) OVER (PARTITION BY model_name, roles) AS total
    FROM judged
    GROUP BY model_name, roles, label
),
predictions AS (
    SELECT model_name, roles, prediction AS label, count(*) AS times FROM judged GROUP BY ALL
),
rates AS (
    SELECT counts.*, coalesce(times, 0) AS predicted, coalesce(tp / times, 0) AS precision,
           tp / actual AS recall, 2 * tp / (actual + predicted) AS f1,
           coalesce((predicted - tp) / nullif(total - actual, 0), 'NaN'::DOUBLE) AS fpr
    FROM counts LEFT JOIN predictions USING (model_name, roles, label)
)
SELECT model_name, roles, count(*)::INT AS labels,
       sum(precision * actual / total) AS weighted_precision,
       sum(recall * actual / total) AS weighted_recall,
       sum(f1 * actual / total) AS weighted_f1,
       sum(fpr * actual / total) AS weighted_fpr
FROM rates
GROUP BY ALL
