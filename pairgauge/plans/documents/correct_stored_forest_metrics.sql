-- The weighted rates of stored forest matrices, read with columns as actual classes.
WITH documents AS (SELECT DISTINCT ON (run_id) * FROM metric_docs),
matrices AS (
    SELECT run_id, [
        [try_cast(word AS DOUBLE) FOR word IN string_split(line, ' ') IF word <> '']
        FOR line IN string_split(performance.confusion_matrix, chr(10)) IF trim(line, ' ') <> ''
    ] AS matrix
    FROM documents
    WHERE methodology = 'RandomForest'
),
classes AS (
    SELECT *, list_sum(flatten(matrix)) AS total, generate_subscripts(matrix, 1) AS class
    FROM matrices
    WHERE list_bool_and([len(line) = len(matrix) FOR line IN matrix])
      AND list_bool_and([coalesce(cell >= 0 AND isfinite(cell), false) FOR cell IN flatten(matrix)])
),
counts AS (
    SELECT *, matrix[class][class] AS tp, list_sum(matrix[class]) AS predicted,
           list_sum([line[class] FOR line IN matrix]) AS actual
    FROM classes
)
SELECT run_id, len(matrix)::INT AS classes, round(total)::BIGINT AS test_rows,
       sum(coalesce(tp / nullif(predicted, 0), 0) * actual / total) AS weighted_precision,
       sum(2 * tp / (actual + predicted) * actual / total) AS weighted_f1,
       sum(coalesce((predicted - tp) / nullif(total - actual, 0), 'NaN'::DOUBLE) * actual / total)
           AS weighted_fpr
FROM counts
WHERE actual > 0
GROUP BY ALL
