-- uses: decoded_messages
-- Identical key and payload delivered at several offsets.
SELECT topic, arg_min("partition", (kafka_ts, "partition", "offset")) AS first_partition,
       arg_min("offset", (kafka_ts, "partition", "offset")) AS first_offset,
       count(*) AS copies, min(kafka_ts) AS first_arrival, max(kafka_ts) AS last_arrival
FROM messages WHERE octet_length("value") > 0
GROUP BY topic, "key", "value" HAVING count(*) >= 2
