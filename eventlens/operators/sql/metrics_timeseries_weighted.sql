-- uses: current_metrics
-- Hourly page-view duration, each window mean weighted by its event count, whole span.
SELECT make_timestamp(epoch_us(window_start) - (((epoch_us(window_start) % 3600000000) + 3600000000) % 3600000000)) AS "timestamp",
       sum(avg_duration_ms * event_count) / sum(event_count) AS value
FROM current_metrics WHERE avg_duration_ms IS NOT NULL
GROUP BY 1 HAVING sum(event_count) <> 0 ORDER BY 1
