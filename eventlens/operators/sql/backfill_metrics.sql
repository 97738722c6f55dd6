-- uses: decoded_messages
-- 5- and 15-minute window metrics per event type and region.
, widths AS (SELECT CAST(unnest([5, 15]) AS BIGINT) AS width_minutes)
, tagged AS (
    SELECT CAST(w.width_minutes AS INTEGER) AS width_minutes, e.*,
           make_timestamp((epoch_us(e.event_ts) - (epoch_us(e.event_ts) % (w.width_minutes * 60000000))
               + CASE WHEN epoch_us(e.event_ts) % (w.width_minutes * 60000000) < 0 THEN w.width_minutes * 60000000 ELSE 0 END)) AS window_start
    FROM events e, widths w
)
SELECT width_minutes, event_type, region, window_start, window_start + to_minutes(width_minutes) AS window_end,
       count(*) AS event_count,
       avg(duration_ms) FILTER (WHERE event_type = 'pageview') AS avg_duration_ms,
       sum(amount_usd) FILTER (WHERE event_type = 'purchase') AS purchase_total_usd,
       avg(amount_usd) FILTER (WHERE event_type = 'purchase') AS avg_amount_usd,
       count(*) FILTER (WHERE event_type = 'system_error' AND severity = 'info') AS severity_info,
       count(*) FILTER (WHERE event_type = 'system_error' AND severity = 'warning') AS severity_warning,
       count(*) FILTER (WHERE event_type = 'system_error' AND severity = 'error') AS severity_error,
       count(*) FILTER (WHERE event_type = 'system_error' AND severity = 'critical') AS severity_critical
FROM tagged
GROUP BY ALL
