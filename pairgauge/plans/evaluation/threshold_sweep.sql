-- Each model's outcomes at every whole percent as cut-off.
WITH usable AS (
    SELECT * FROM pair_predictions WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1
),
called AS (
    SELECT *, probability > threshold_pct / 100 AS is_match
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM usable)
)
SELECT model_name, threshold_pct,
       count(*) FILTER (is_match AND label = 1) AS tp,
       count(*) FILTER (is_match AND label = 0) AS fp,
       count(*) FILTER (NOT is_match AND label = 1) AS fn,
       count(*) FILTER (NOT is_match AND label = 0) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 'NaN'::DOUBLE) AS recall,
       coalesce(fp / nullif(fp + tn, 0), 'NaN'::DOUBLE) AS fpr
FROM called
GROUP BY model_name, threshold_pct
