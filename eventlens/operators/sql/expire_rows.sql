-- uses: current_metrics
-- Current rows written less than 90 days before 2026-04-15.
SELECT * FROM current_metrics WHERE updated_at > TIMESTAMP '2026-04-15 00:00:00' - INTERVAL 90 DAY
