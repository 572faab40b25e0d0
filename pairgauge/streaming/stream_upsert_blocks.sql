-- The latest change of each block key.
SELECT group_id, entity_id, group_type, update_id, identity_key, data_json,
       min(batch_dt) OVER same_key AS created_at, batch_dt AS modified_at,
       num_records, num_parcels, num_merged_parcels
FROM block_updates
WHERE group_id IS NOT NULL AND entity_id IS NOT NULL AND group_type IS NOT NULL
WINDOW same_key AS (PARTITION BY group_id, entity_id, group_type)
QUALIFY row_number() OVER (same_key ORDER BY batch_dt DESC, update_id DESC) = 1
