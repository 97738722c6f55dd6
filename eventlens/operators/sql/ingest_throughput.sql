-- uses: decoded_messages
-- Messages and kilobytes per second per 10-second arrival interval.
SELECT make_timestamp(epoch_us(kafka_ts) - (((epoch_us(kafka_ts) % 10000000) + 10000000) % 10000000)) AS interval_start,
       count(*) AS messages, count(*) / 10.0 AS events_per_s,
       sum(coalesce(octet_length("value"), 0)) / 1024.0 / 10.0 AS kb_per_s
FROM messages GROUP BY 1
