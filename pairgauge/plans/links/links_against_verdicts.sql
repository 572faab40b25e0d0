-- The outcomes of the three ways of matching, with chains found by listing every reachable deed.
WITH RECURSIVE deed_pair AS (
    SELECT source_deed_id, target_deed_id,
           coalesce(bool_or(apn_lev_ratio_score = 0), false) AS by_parcel,
           coalesce(bool_or(apn_lev_ratio_score = 0 OR addr_lev_ratio_score = 0), false) AS by_link,
           arg_max(label, (predicted_at, prediction_id)) FILTER (label IN (0, 1)) = 1 AS is_match
    FROM deed_pairs LEFT JOIN pair_predictions USING (pair_id)
    GROUP BY ALL
),
links AS (
    SELECT unnest([source_deed_id, target_deed_id]) AS near,
           unnest([target_deed_id, source_deed_id]) AS far
    FROM deed_pair
    WHERE by_link
),
reach AS (
    SELECT DISTINCT source_deed_id, source_deed_id AS target_deed_id FROM deed_pair
    UNION
    SELECT source_deed_id, far FROM reach JOIN links ON near = target_deed_id
),
calls AS (
    SELECT is_match, unnest(['parcel_number', 'link', 'group']) AS method,
           unnest([by_parcel, by_link, reach.source_deed_id IS NOT NULL]) AS says
    FROM deed_pair LEFT JOIN reach USING (source_deed_id, target_deed_id)
)
SELECT method, count(*) FILTER (is_match AND says) AS tp,
       count(*) FILTER (NOT is_match AND says) AS fp,
       count(*) FILTER (is_match AND NOT says) AS fn,
       count(*) FILTER (NOT is_match AND NOT says) AS tn,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall
FROM calls
GROUP BY method
