-- The latest version of each block key among stored rows and changes.
WITH versions AS (
    SELECT * FROM block_members
    UNION ALL BY NAME
    SELECT *, batch_dt AS created_at, batch_dt AS modified_at FROM block_updates
)
SELECT group_id, entity_id, group_type, identity_key, data_json,
       min(created_at) OVER same_key AS created_at, modified_at,
       num_records, num_parcels, num_merged_parcels
FROM versions
WHERE group_id IS NOT NULL AND entity_id IS NOT NULL AND group_type IS NOT NULL
WINDOW same_key AS (PARTITION BY group_id, entity_id, group_type)
QUALIFY row_number() OVER (
    same_key ORDER BY modified_at DESC, update_id DESC, num_records DESC, num_parcels DESC,
                      num_merged_parcels DESC, identity_key DESC, data_json DESC
) = 1
