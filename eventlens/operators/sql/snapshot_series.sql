-- uses: current_metrics
-- Trailing 10-minute KPIs at every 5-minute tick with data.
, floored AS (
    SELECT *, make_timestamp(epoch_us(window_start) - (((epoch_us(window_start) % 300000000) + 300000000) % 300000000)) AS w5
    FROM current_metrics
)
, tagged AS (
    SELECT f.*, f.w5 + to_minutes(5 * k) AS ts FROM floored f, (SELECT unnest([1, 2]) AS k) ks
)
SELECT ts,
       CAST(coalesce(sum(event_count) FILTER (WHERE event_type = 'pageview'), 0) AS BIGINT) AS pageview,
       CAST(coalesce(sum(event_count) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS purchase,
       CAST(coalesce(sum(event_count) FILTER (WHERE event_type = 'system_error'), 0) AS BIGINT) AS system_error,
       CAST(coalesce(sum(event_count), 0) AS BIGINT) AS total,
       CASE WHEN coalesce(sum(event_count), 0) > 0 THEN
           (coalesce(sum(event_count) FILTER (WHERE event_type = 'system_error'), 0) * 20000 + sum(event_count)) // (2 * sum(event_count)) / 100.0
           ELSE 0.0 END AS error_rate,
       CAST(round(coalesce(sum(CAST(purchase_total_usd AS DECIMAL(38, 10))), 0), 2) AS DOUBLE) AS purchase_usd
FROM tagged GROUP BY ts
