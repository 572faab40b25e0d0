-- One record per sale, whose deeds are found by listing every deed that each can reach.
WITH RECURSIVE latest AS (
    SELECT * FROM deed_pairs
    QUALIFY row_number() OVER (
        PARTITION BY source_deed_id, target_deed_id ORDER BY scored_at DESC, pair_id DESC) = 1
),
links AS (
    SELECT unnest([source_deed_id, target_deed_id]) AS near,
           unnest([target_deed_id, source_deed_id]) AS far
    FROM latest
    WHERE date_interval_match = 1
      AND (apn_lev_ratio_score = 0 OR addr_lev_ratio_score = 0 AND buyer_lev_ratio_score = 0)
      AND source_deed_id IN (SELECT deed_id FROM deeds)
      AND target_deed_id IN (SELECT deed_id FROM deeds)
),
reach AS (
    SELECT deed_id, deed_id AS reached FROM deeds
    UNION
    SELECT deed_id, far FROM reach JOIN links ON near = reached
),
sold AS (
    SELECT * FROM deeds JOIN (SELECT deed_id, min(reached) AS sale_id FROM reach GROUP BY ALL)
        USING (deed_id)
),
stated AS (
    SELECT sale_id, loaded_at, unnest([1, 2, 3, 4, 5]) AS field,
           translate(trim(unnest([county_code, apn, address, buyer_name, seller_name]), ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS value
    FROM sold
),
ranked AS (
    SELECT sale_id, field, value, row_number() OVER (
        PARTITION BY sale_id, field ORDER BY count(*) DESC, max(loaded_at) DESC, value) AS rank
    FROM stated
    WHERE value <> ''
    GROUP BY sale_id, field, value
),
chosen AS (
    SELECT sale_id, map_from_entries(list((field, value)) FILTER (rank = 1)) AS winners,
           count(*) FILTER (rank = 2) AS disputed
    FROM ranked
    GROUP BY sale_id
)
SELECT sale_id, deed_ids, winners[1] AS county_code, winners[2] AS apn, winners[3] AS address,
       winners[4] AS buyer_name, winners[5] AS seller_name, sale_date,
       coalesce(disputed, 0)::INT AS disputed_fields
FROM (
    SELECT sale_id, list(deed_id ORDER BY deed_id) AS deed_ids, min(sale_date) AS sale_date
    FROM sold
    GROUP BY sale_id
) LEFT JOIN chosen USING (sale_id)
