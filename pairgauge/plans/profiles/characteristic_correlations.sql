-- The correlation of every two characteristics over the rows that have both.
WITH pair_values AS (
    SELECT * EXCLUDE (raw), if(isnan(raw), NULL, raw) AS value,
           (characteristic LIKE '%match')::DOUBLE AS hit_score
    FROM (SELECT *, apn_lev_ratio_score AS apn FROM deed_pairs)
    UNPIVOT INCLUDE NULLS (raw FOR characteristic IN (COLUMNS('score$|match$')))
),
placed AS (
    SELECT pair_id, characteristic, value,
           list_position(['apn_le', 'addr_l', 'buyer_', 'seller', 'date_i', 'date_e'],
                         left(characteristic, 6)) AS place
    FROM pair_values
)
SELECT a.characteristic AS characteristic_a, b.characteristic AS characteristic_b,
       count(a.value + b.value) AS sample,
       nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM placed AS a JOIN placed AS b ON a.pair_id = b.pair_id AND a.place < b.place
GROUP BY ALL
