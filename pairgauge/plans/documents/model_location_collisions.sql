-- The runs that were not the first at their model location.
WITH documents AS (SELECT DISTINCT ON (run_id) * FROM metric_docs)
SELECT run_id, linkage_name, performance.model_location,
       first_value(run_id) OVER (location ORDER BY date_time_millis, run_id) AS owner_run_id,
       count(*) OVER location AS runs_sharing
FROM documents
WHERE performance.model_location <> ''
WINDOW location AS (PARTITION BY performance.model_location)
QUALIFY run_id <> owner_run_id
