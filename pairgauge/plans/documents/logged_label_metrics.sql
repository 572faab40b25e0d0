-- The last logged rates of each run and label.
WITH figures AS (
    SELECT *, unnest(regexp_extract(
        rtrim(message, ' '),
        '^(Precision|Recall|FPR|F1-Score)\(([+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)\)'
            || ' = ([+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?|NaN)$',
        ['measure', 'label_text', 'value_text']
    ))
    FROM run_logs
),
latest AS (
    SELECT run_id, measure, label_text::DOUBLE AS label, value_text::DOUBLE AS value
    FROM figures
    WHERE measure <> ''
    QUALIFY row_number() OVER (
        PARTITION BY run_id, measure, label ORDER BY date_time_millis DESC, message DESC
    ) = 1
)
SELECT run_id, label, max(value) FILTER (measure = 'Precision') AS precision,
       max(value) FILTER (measure = 'Recall') AS recall,
       max(value) FILTER (measure = 'FPR') AS fpr, max(value) FILTER (measure = 'F1-Score') AS f1
FROM latest
GROUP BY ALL
