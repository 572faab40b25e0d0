-- The characteristics of the complete report, beside its populations and performance.
WITH pair_values AS (
    SELECT * EXCLUDE (raw), if(isnan(raw), NULL, raw) AS value,
           (characteristic LIKE '%match')::DOUBLE AS hit_score
    FROM (SELECT *, apn_lev_ratio_score AS apn FROM deed_pairs)
    UNPIVOT INCLUDE NULLS (raw FOR characteristic IN (COLUMNS('score$|match$')))
),
judged AS (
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
live AS (SELECT * FROM rates WHERE model_name = 'forest_live')
SELECT list_position(['date_e', 'date_i', 'seller', 'buyer_', 'addr_l', 'apn_le'],
                     left(characteristic, 6)) - 1 AS position,
       characteristic, characteristic = 'apn_lev_ratio_score' AS is_label,
       count(value) AS sample, avg(value) AS avg, count(*) FILTER (value = hit_score) AS hits,
       (SELECT count(*) FROM deeds WHERE provider = 'source') AS source_population,
       (SELECT count(*) FROM deeds WHERE provider = 'target') AS target_population,
       (SELECT sum(tp) / max(total) FROM live) AS accuracy,
       (SELECT sum(f1 * actual / total) FROM live) AS weighted_f1
FROM pair_values
GROUP BY characteristic
