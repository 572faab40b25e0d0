-- The last saved model of each linkage and version.
WITH documents AS (SELECT DISTINCT ON (run_id) * FROM metric_docs)
SELECT linkage_name, linkage_version, run_id, date_time_millis,
       performance.model_location, performance.accuracy,
       lag(performance.accuracy) OVER (linkage ORDER BY date_time_millis, run_id)
           AS previous_accuracy,
       max(if(isnan(performance.accuracy), NULL, performance.accuracy)) OVER linkage
           AS best_accuracy,
       count(*) OVER linkage AS runs
FROM documents
WHERE doc_index = 'linkage_models' AND performance.model_location <> ''
WINDOW linkage AS (PARTITION BY linkage_name, linkage_version)
QUALIFY row_number() OVER (linkage ORDER BY date_time_millis DESC, run_id DESC) = 1
