-- The characteristics of the unscored pairs that share a block.
-- DuckDB's levenshtein counts bytes, so the characters beyond ASCII, of which there may be 57,
-- are first mapped to control codes and to the lower-case letters that have fallen free.
WITH placed AS (
    SELECT DISTINCT group_type, group_id, deed_id, provider
    FROM block_members JOIN deeds USING (entity_id)
),
candidates AS (
    SELECT DISTINCT source.deed_id AS source_deed_id, target.deed_id AS target_deed_id
    FROM placed AS source JOIN placed AS target USING (group_type, group_id)
    WHERE source.provider = 'source' AND target.provider = 'target'
),
wide_characters AS (
    SELECT DISTINCT unnest(
        regexp_extract_all(concat(apn, address, buyer_name, seller_name), '[^ -~]')
    ) AS character
    FROM deeds
),
prepared AS (
    SELECT deed_id, sale_date, translate(
        translate(trim(COLUMNS('apn|address|_name'), ' '),
                  'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        (SELECT coalesce(string_agg(character, '' ORDER BY character), '') FROM wide_characters),
        array_to_string([chr(code::INT) FOR code IN range(1, 32) || range(97, 123)], '')
    )
    FROM deeds
)
SELECT source_deed_id, target_deed_id,
       levenshtein(s.apn, t.apn)
           / nullif(greatest(length(s.apn), length(t.apn)), 0) AS apn_lev_ratio_score,
       levenshtein(s.address, t.address)
           / nullif(greatest(length(s.address), length(t.address)), 0) AS addr_lev_ratio_score,
       levenshtein(s.buyer_name, t.buyer_name)
           / nullif(greatest(length(s.buyer_name), length(t.buyer_name)), 0)
           AS buyer_lev_ratio_score,
       levenshtein(s.seller_name, t.seller_name)
           / nullif(greatest(length(s.seller_name), length(t.seller_name)), 0)
           AS seller_lev_ratio_score,
       (abs(s.sale_date - t.sale_date) <= 30)::INT AS date_interval_match,
       (s.sale_date = t.sale_date)::INT AS date_exact_match
FROM candidates ANTI JOIN deed_pairs USING (source_deed_id, target_deed_id)
JOIN prepared AS s ON s.deed_id = source_deed_id
JOIN prepared AS t ON t.deed_id = target_deed_id
