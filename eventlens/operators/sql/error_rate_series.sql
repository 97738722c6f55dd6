-- uses: decoded_messages
-- Error rate per 5-minute window with the gauge band.
, per_window AS (
    SELECT make_timestamp(epoch_us(event_ts) - (((epoch_us(event_ts) % 300000000) + 300000000) % 300000000)) AS window_start,
           count(*) AS total, count(*) FILTER (WHERE event_type = 'system_error') AS errors
    FROM events GROUP BY 1
)
SELECT window_start, total, errors, (errors * 20000 + total) // (2 * total) / 100.0 AS error_rate,
       CASE WHEN least(greatest((errors * 20000 + total) // (2 * total) / 100.0, 0.0), 20.0) < 5 THEN 'ok'
            WHEN least(greatest((errors * 20000 + total) // (2 * total) / 100.0, 0.0), 20.0) < 10 THEN 'warning'
            ELSE 'critical' END AS band
FROM per_window
