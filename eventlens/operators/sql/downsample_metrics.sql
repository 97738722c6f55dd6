-- uses: current_metrics
-- Daily rows of 5-minute metrics that are past their 90 days on 2026-04-15.
SELECT event_type, region, CAST(window_start AS DATE) AS window_date, count(*) AS windows, CAST(sum(event_count) AS BIGINT) AS event_count,
       sum(avg_duration_ms * event_count) / nullif(sum(event_count) FILTER (WHERE avg_duration_ms IS NOT NULL), 0) AS avg_duration_ms,
       sum(purchase_total_usd) AS purchase_total_usd,
       sum(avg_amount_usd * event_count) / nullif(sum(event_count) FILTER (WHERE avg_amount_usd IS NOT NULL), 0) AS avg_amount_usd,
       CAST(sum(severity_info) AS BIGINT) AS severity_info, CAST(sum(severity_warning) AS BIGINT) AS severity_warning,
       CAST(sum(severity_error) AS BIGINT) AS severity_error, CAST(sum(severity_critical) AS BIGINT) AS severity_critical
FROM current_metrics WHERE updated_at <= TIMESTAMP '2026-04-15' - INTERVAL 90 DAY GROUP BY ALL
