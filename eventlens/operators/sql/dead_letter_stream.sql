-- uses: decoded_messages
-- Rejected messages with the first failed check and the raw payload.
SELECT topic, "partition", "offset", kafka_ts, reject_reason, raw_value FROM dead
