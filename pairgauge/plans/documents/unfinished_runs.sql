-- The runs with log lines but no document.
SELECT run_id, count(DISTINCT (date_time_millis, message)) AS lines,
       min(date_time_millis) AS first_millis, max(date_time_millis) AS last_millis,
       CASE WHEN bool_or(starts_with(message, 'storing model to:')) THEN 'storing'
            WHEN bool_or(starts_with(message, 'Test Error')) THEN 'evaluating'
            ELSE 'training' END AS stage,
       last(message ORDER BY date_time_millis, message) FILTER (message IS NOT NULL)
           AS last_message
FROM run_logs ANTI JOIN metric_docs USING (run_id)
GROUP BY run_id
