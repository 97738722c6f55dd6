-- uses: current_metrics
-- Per series, 5-minute windows without a row between the first and last.
SELECT event_type, region, min(window_start) AS first_window, max(window_start) AS last_window,
       count(DISTINCT window_start) AS present,
       CAST((epoch_us(max(window_start)) - epoch_us(min(window_start))) // 300000000 + 1 AS BIGINT) AS expected,
       CAST((epoch_us(max(window_start)) - epoch_us(min(window_start))) // 300000000 + 1 - count(DISTINCT window_start) AS BIGINT) AS missing
FROM current_metrics GROUP BY ALL
