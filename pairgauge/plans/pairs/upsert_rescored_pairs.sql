-- The latest row of each deed pair, and its number of rows.
SELECT source_deed_id, target_deed_id, pair_id, scored_at, COLUMNS('score$|match$'),
       count(*) OVER deed_pair AS times_scored
FROM deed_pairs
WINDOW deed_pair AS (PARTITION BY source_deed_id, target_deed_id)
QUALIFY row_number() OVER (deed_pair ORDER BY scored_at DESC, pair_id DESC) = 1
