-- uses: decoded_messages
-- KPI snapshot at 2026-05-20 12:00 from messages that had arrived by then.
, arrived AS (SELECT * FROM events WHERE kafka_ts <= TIMESTAMP '2026-05-20 12:00:00')
, metrics AS (
    SELECT event_type, region,
           make_timestamp(epoch_us(event_ts) - (((epoch_us(event_ts) % 300000000) + 300000000) % 300000000)) AS window_start,
           count(*) AS event_count, sum(amount_usd) FILTER (WHERE event_type = 'purchase') AS purchase_total_usd
    FROM arrived GROUP BY 1, 2, 3
)
, recent AS (SELECT * FROM metrics WHERE window_start >= TIMESTAMP '2026-05-20 11:50:00')
, latest AS (
    SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY window_start DESC, region ASC NULLS LAST) AS pos FROM recent
)
, totals AS (SELECT event_type, sum(event_count) AS total_count FROM recent GROUP BY 1)
SELECT TIMESTAMP '2026-05-20 12:00:00' AS ts,
       (SELECT coalesce(map_from_entries(list((event_type, CAST(total_count AS BIGINT)))), MAP {}) FROM totals) AS event_type_counts,
       CAST(round(coalesce((SELECT sum(CAST(coalesce(purchase_total_usd, 0) AS DECIMAL(38, 10))) FROM latest
                            WHERE event_type = 'purchase' AND pos <= 5), 0), 2) AS DOUBLE) AS purchase_total_usd,
       coalesce((SELECT (sum(total_count) FILTER (WHERE event_type = 'system_error') * 20000 + sum(total_count))
                        // (2 * sum(total_count)) / 100.0 FROM totals), 0.0) AS error_rate
