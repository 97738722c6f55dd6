-- The latest revision per (event_type, region, window_start): greatest updated_at,
-- then greater event_count, then smaller doc_id. A NULL region is its own key.
WITH revisions AS (
    SELECT doc_id, event_type, region, window_start AT TIME ZONE 'UTC' AS window_start,
           window_end AT TIME ZONE 'UTC' AS window_end, event_count, avg_duration_ms, purchase_total_usd,
           avg_amount_usd, severity_info, severity_warning, severity_error, severity_critical,
           updated_at AT TIME ZONE 'UTC' AS updated_at
    FROM metric_revisions
),
ranked_revisions AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_type, region, window_start
        ORDER BY updated_at DESC, event_count DESC, doc_id ASC) AS pos
    FROM revisions
),
current_metrics AS (
    SELECT event_type, region, window_start, window_end, event_count, avg_duration_ms, purchase_total_usd,
           avg_amount_usd, severity_info, severity_warning, severity_error, severity_critical, updated_at
    FROM ranked_revisions WHERE pos = 1
)
