-- Each stored hit rate beside the linkage's one before.
WITH documents AS (SELECT DISTINCT ON (run_id) * FROM metric_docs),
listed AS (
    SELECT *, generate_subscripts(characteristic_list, 1) AS place,
           unnest(characteristic_list) AS info
    FROM documents
),
rates AS (
    SELECT *, info.name AS characteristic, info.hits / info.sample AS hit_rate
    FROM listed
    WHERE info.name IS NOT NULL AND info.hits IS NOT NULL AND info.sample > 0
    QUALIFY row_number() OVER (PARTITION BY run_id, info.name ORDER BY place) = 1
)
SELECT run_id, characteristic, linkage_name, hit_rate,
       lag(run_id) OVER series AS previous_run_id, lag(hit_rate) OVER series AS previous_hit_rate
FROM rates
WINDOW series AS (PARTITION BY linkage_name, characteristic ORDER BY date_time_millis, run_id)
