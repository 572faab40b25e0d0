-- One row per document and characteristic, or one at position -1.
WITH documents AS (SELECT DISTINCT ON (run_id) * FROM metric_docs),
listed AS (
    SELECT *, generate_subscripts(characteristic_list, 1) - 1 AS position,
           unnest(characteristic_list) AS info
    FROM documents
    UNION ALL
    SELECT *, -1, NULL FROM documents WHERE coalesce(len(characteristic_list), 0) = 0
)
SELECT run_id, position::INT AS position, doc_index, linkage_name, date_time_millis,
       source_info.name AS source_name, label_info.name AS label_name, performance.accuracy,
       info.name AS characteristic, info.hit_score, info.sample, info.hits, info.avg
FROM listed
