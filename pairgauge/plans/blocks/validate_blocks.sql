-- The block keys with a null field, several rows or bad JSON.
SELECT group_id, entity_id, group_type, 'null_key' AS problem, count(*) AS row_count
FROM block_members
WHERE group_id IS NULL OR entity_id IS NULL OR group_type IS NULL
GROUP BY ALL
UNION ALL
SELECT group_id, entity_id, group_type, 'duplicate_key', count(*)
FROM block_members
WHERE group_id IS NOT NULL AND entity_id IS NOT NULL AND group_type IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT group_id, entity_id, group_type, 'bad_json', count(*)
FROM block_members
WHERE data_json IS NOT NULL AND try(json_type(data_json)) IS DISTINCT FROM 'OBJECT'
GROUP BY ALL
