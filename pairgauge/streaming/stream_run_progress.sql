-- Each run's stage and running time.
SELECT run_id, min(metric.name) AS linkage_name, min(date_time_millis) AS first_millis,
       max(date_time_millis) - first_millis AS elapsed_millis,
       CASE WHEN bool_or(starts_with(message, 'storing model to:')) THEN 'storing'
            WHEN bool_or(starts_with(message, 'Test Error')) THEN 'evaluating'
            ELSE 'training' END AS stage
FROM run_logs
GROUP BY run_id
