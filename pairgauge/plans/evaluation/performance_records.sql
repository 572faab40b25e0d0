-- Each model's accuracy, weighted rates and texts.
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
),
label_sets AS (SELECT DISTINCT model_name, label FROM judged),
matrix AS (
    SELECT a.model_name, a.label, b.label AS prediction, count(judged.label) AS row_count
    FROM label_sets AS a JOIN label_sets AS b USING (model_name)
    LEFT JOIN judged ON (judged.model_name, judged.label, judged.prediction)
                      = (a.model_name, a.label, b.label)
    GROUP BY ALL
),
lines AS (
    SELECT model_name, label, string_agg(row_count, ' ' ORDER BY prediction) AS line
    FROM matrix
    GROUP BY ALL
)
SELECT model_name, sum(tp) / max(total) AS accuracy,
       sum(precision * actual / total) AS weighted_precision,
       sum(recall * actual / total) AS weighted_recall,
       sum(f1 * actual / total) AS weighted_f1,
       sum(fpr * actual / total) AS weighted_fpr,
       string_agg(
           'Precision(' || label::VARCHAR::DECIMAL(18, 1) || ') = '
               || precision::VARCHAR::DECIMAL(18, 6) || ' ', '' ORDER BY label
       ) AS label_performance,
       string_agg(line, chr(10) ORDER BY label) AS confusion_matrix
FROM rates JOIN lines USING (model_name, label)
GROUP BY model_name
