-- uses: current_metrics
-- Revisions in the fixed schema with the rules each breaks.
SELECT doc_id, event_type, region, window_start, window_end, event_count, avg_duration_ms, purchase_total_usd, avg_amount_usd,
       severity_info, severity_warning, severity_error, severity_critical, updated_at,
       list_filter([
           CASE WHEN region IS NULL THEN 'region_null' END,
           CASE WHEN epoch_us(window_start) % 300000000 <> 0 OR epoch_us(window_end) <> epoch_us(window_start) + 300000000 THEN 'window_misaligned' END,
           CASE WHEN (avg_duration_ms IS NOT NULL AND event_type IS DISTINCT FROM 'pageview')
                  OR (purchase_total_usd IS NOT NULL AND event_type IS DISTINCT FROM 'purchase')
                  OR (avg_amount_usd IS NOT NULL AND event_type IS DISTINCT FROM 'purchase')
                  OR (event_type IS DISTINCT FROM 'system_error'
                      AND (severity_info <> 0 OR severity_warning <> 0 OR severity_error <> 0 OR severity_critical <> 0))
                THEN 'measure_on_wrong_type' END,
           CASE WHEN severity_info + severity_warning + severity_error + severity_critical > event_count THEN 'severity_over_count' END
       ], lambda x: x IS NOT NULL) AS violations
FROM revisions
