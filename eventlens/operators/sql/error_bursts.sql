-- uses: decoded_messages
-- Minutes in which one service logged at least 5 errors.
SELECT region AS service,
       make_timestamp(epoch_us(event_ts) - (((epoch_us(event_ts) % 60000000) + 60000000) % 60000000)) AS window_start,
       count(*) AS errors, count(*) FILTER (WHERE severity = 'critical') AS critical
FROM events WHERE event_type = 'system_error'
GROUP BY 1, 2 HAVING count(*) >= 5
