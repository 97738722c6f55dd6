-- uses: current_metrics
-- Hourly page-view counts over the 24 hours before 2026-04-27 19:00, gaps filled with 0.
, matched AS (
    SELECT make_timestamp(epoch_us(window_start) - (((epoch_us(window_start) % 3600000000) + 3600000000) % 3600000000)) AS bucket, event_count
    FROM current_metrics
    WHERE event_type = 'pageview' AND window_start BETWEEN TIMESTAMP '2026-04-26 19:00:00' AND TIMESTAMP '2026-04-27 19:00:00'
)
, sums AS (SELECT bucket, coalesce(sum(event_count), 0) AS v FROM matched GROUP BY 1)
, calendar AS (
    SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)) AS bucket FROM sums HAVING count(*) > 0
)
SELECT c.bucket AS "timestamp", CAST(coalesce(s.v, 0) AS DOUBLE) AS value
FROM calendar c LEFT JOIN sums s ON c.bucket = s.bucket ORDER BY 1
