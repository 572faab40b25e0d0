-- The members and counters of the parcel, street and buyer blocks.
WITH upper_cased AS (
    SELECT entity_id, nullif(county_code, '') AS county, sale_date,
           translate(COLUMNS('^(apn|address|buyer_name)$'),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    FROM deeds
),
parts AS (
    SELECT entity_id, county, year(sale_date) AS year,
           nullif(regexp_replace(apn, '[ -]', '', 'g'), '') AS parcel,
           regexp_extract_all(address, '[^ ]+')[2] AS street,
           regexp_extract_all(buyer_name, '[^ ]+')[1] AS buyer
    FROM upper_cased
),
placed AS (
    SELECT entity_id, parcel, unnest(['parcel', 'street', 'buyer']) AS group_type,
           county || '|' || unnest([parcel, street, buyer || '|' || year]) AS identity_key
    FROM parts
),
counters AS (
    SELECT group_type, identity_key, sum(deeds)::INT AS num_records,
           count(parcel)::INT AS num_parcels,
           (count(parcel) FILTER (deeds > 1))::INT AS num_merged_parcels
    FROM (SELECT group_type, identity_key, parcel, count(*) AS deeds FROM placed GROUP BY ALL)
    GROUP BY ALL
)
SELECT DISTINCT group_type, identity_key, entity_id, left(sha256(identity_key), 32) AS group_id,
       num_records, num_parcels, num_merged_parcels
FROM placed JOIN counters USING (group_type, identity_key)
