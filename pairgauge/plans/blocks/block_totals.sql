-- Each block's members, counters and times.
SELECT group_type, group_id, count(DISTINCT entity_id) AS members,
       coalesce(sum(num_records), 0)::BIGINT AS num_records,
       coalesce(sum(num_parcels), 0)::BIGINT AS num_parcels,
       coalesce(sum(num_merged_parcels), 0)::BIGINT AS num_merged_parcels,
       min(created_at) AS first_created, max(modified_at) AS last_modified
FROM (SELECT DISTINCT * FROM block_members)
WHERE group_id IS NOT NULL AND entity_id IS NOT NULL AND group_type IS NOT NULL
GROUP BY group_type, group_id
