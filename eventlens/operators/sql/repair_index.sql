-- Current rows that a second store lacks or holds outdated after its writes from 2026-04-27 18:36 to 19:00 failed.
WITH current_rows AS (
    SELECT * FROM metric_revisions
    QUALIFY row_number() OVER (PARTITION BY event_type, region, window_start ORDER BY updated_at DESC, event_count DESC, doc_id) = 1
)
, indexed AS (
    SELECT * FROM metric_revisions WHERE NOT (updated_at >= TIMESTAMP '2026-04-27 18:36:00' AND updated_at < TIMESTAMP '2026-04-27 19:00:00')
    QUALIFY row_number() OVER (PARTITION BY event_type, region, window_start ORDER BY updated_at DESC, event_count DESC, doc_id) = 1
)
SELECT c.event_type, c.region, c.window_start, CASE WHEN i.doc_id IS NULL THEN 'missing' ELSE 'outdated' END AS state,
       c.event_count, i.event_count AS indexed_count, c.updated_at
FROM current_rows c
LEFT JOIN indexed i ON i.event_type = c.event_type AND i.region IS NOT DISTINCT FROM c.region AND i.window_start = c.window_start
WHERE i.doc_id IS NULL OR i.updated_at < c.updated_at
