-- Candidate and true pairs per block type, from listing all of them.
WITH placed AS (
    SELECT DISTINCT group_type, group_id, deed_id, provider
    FROM block_members JOIN deeds USING (entity_id)
),
candidates AS (
    SELECT DISTINCT group_type, source.deed_id AS source_deed_id, target.deed_id AS target_deed_id
    FROM placed AS source JOIN placed AS target USING (group_type, group_id)
    WHERE source.provider = 'source' AND target.provider = 'target'
),
truth AS (
    SELECT source.deed_id AS source_deed_id, target.deed_id AS target_deed_id, true AS is_true
    FROM deeds AS source JOIN deeds AS target
        ON source.county_code = target.county_code AND trim(source.apn, ' ') = trim(target.apn, ' ')
    WHERE source.provider = 'source' AND target.provider = 'target' AND trim(source.apn, ' ') <> ''
),
block_types AS (
    SELECT DISTINCT group_type
    FROM block_members
    WHERE group_id IS NOT NULL AND entity_id IS NOT NULL AND group_type IS NOT NULL
),
counts AS (
    SELECT group_type, count(source_deed_id) AS candidate_pairs,
           (SELECT count(*) FROM truth) AS true_pairs, count(is_true) AS true_candidates
    FROM block_types LEFT JOIN candidates USING (group_type)
    LEFT JOIN truth USING (source_deed_id, target_deed_id)
    GROUP BY group_type
)
SELECT *, true_candidates / nullif(true_pairs, 0) AS completeness,
       true_candidates / nullif(candidate_pairs, 0) AS quality
FROM counts
