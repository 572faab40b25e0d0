-- Each submission's violations of the declared document.
WITH submissions AS (
    SELECT DISTINCT submission_id,
           CASE WHEN try(json_type(body_json)) = 'OBJECT' THEN body_json END AS body
    FROM metric_submissions
),
declared(field, kind) AS (VALUES
    ('name', 'string'),
    ('source', 'object'), ('source.name', 'string'),
    ('source.population', 'integer'), ('source.eligible_population', 'integer'),
    ('target', 'object'), ('target.name', 'string'),
    ('target.population', 'integer'), ('target.eligible_population', 'integer'),
    ('characteristics', 'object'), ('characteristics.name', 'string'),
    ('characteristics.hits', 'integer'), ('characteristics.score', 'number'),
    ('characteristics.methodology', 'string')
),
judged AS (
    SELECT submission_id, field, coalesce(json_type(body, '$.' || field), 'NULL') AS found,
           CASE
               WHEN found = 'NULL' THEN CASE WHEN field LIKE 'characteristics.%'
                   AND json_type(body, '$.characteristics') = 'OBJECT' THEN 'missing' END
               WHEN kind = 'string' AND found = 'VARCHAR' THEN NULL
               WHEN kind = 'object' AND found = 'OBJECT' THEN NULL
               WHEN kind = 'number' AND found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN NULL
               WHEN kind = 'integer' AND found IN ('BIGINT', 'UBIGINT')
                   AND try_cast(body ->> ('$.' || field) AS INT) IS NOT NULL THEN NULL
               ELSE 'wrong_type'
           END AS problem
    FROM submissions JOIN declared ON body IS NOT NULL
),
violations AS (
    SELECT submission_id, field, problem FROM judged WHERE problem IS NOT NULL
    UNION ALL
    SELECT submission_id, '$', 'malformed' FROM submissions WHERE body IS NULL
)
SELECT * FROM violations
