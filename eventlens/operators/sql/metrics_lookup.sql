-- uses: current_metrics
-- Stored purchase rows of us-east over the whole span.
SELECT * FROM current_metrics WHERE event_type = 'purchase' AND region = 'us-east' ORDER BY window_start
