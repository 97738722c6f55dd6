-- uses: current_metrics
-- Current rows: the last write per key.
SELECT * FROM current_metrics
