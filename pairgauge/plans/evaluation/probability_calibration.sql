-- Claimed and actual shares of matches in each tenth of the probability.
SELECT model_name,
       least(floor(probability * 10), 9)::INT AS band,
       count(*) AS row_count,
       avg(probability) AS mean_probability,
       avg(label) AS match_share,
       avg((probability - label) * (probability - label)) AS brier_score
FROM pair_predictions
WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1
GROUP BY ALL
