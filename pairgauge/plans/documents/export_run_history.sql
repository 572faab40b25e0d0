-- Each run's start in New York, with the size of its log.
WITH logged AS (
    SELECT run_id, min(date_time_millis) AS first_millis, count(*) AS log_lines,
           sum(length(message)) AS log_chars
    FROM (SELECT DISTINCT * FROM run_logs)
    GROUP BY run_id
),
runs AS (
    SELECT *, coalesce(date_time_millis, first_millis) AS start_millis,
           epoch_ms(start_millis) AS utc_time,
           timezone('America/New_York', timezone('UTC', utc_time)) AS local_time
    FROM (SELECT DISTINCT run_id, date_time_millis, doc_index, performance.accuracy FROM metric_docs)
    FULL JOIN logged USING (run_id)
)
SELECT run_id, strftime(local_time, '%Y-%m') AS month,
       strftime(local_time, '%Y-%m-%dT%H:%M:%S') AS time_stamp,
       if(date_diff('hour', local_time, utc_time) = 4, 'EDT', 'EST') AS time_zone,
       start_millis, doc_index, accuracy, coalesce(log_lines, 0) AS log_lines,
       coalesce(log_chars, 0)::BIGINT AS log_chars
FROM runs
