-- The top-level fields of the blocks' JSON objects by kind of value.
WITH objects AS (
    SELECT group_type, data_json, row_number() OVER () AS row_no,
           count(*) OVER (PARTITION BY group_type) AS all_objects
    FROM block_members
    WHERE try(json_type(data_json)) = 'OBJECT'
),
fields AS (
    SELECT group_type, all_objects, row_no, entry.key AS field,
           arg_max(entry.type, entry.id) AS found
    FROM objects, json_each(data_json) AS entry
    GROUP BY ALL
)
SELECT group_type, field,
       CASE WHEN found = 'VARCHAR' THEN 'string'
            WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(found) END AS kind,
       count(*) AS row_count, count(*) / max(all_objects) AS share
FROM fields
GROUP BY ALL
