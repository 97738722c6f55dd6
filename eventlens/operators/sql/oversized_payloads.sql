-- uses: decoded_messages
-- Messages whose payload reaches 2,048 bytes.
SELECT topic, "partition", "offset", CAST(octet_length("value") AS INTEGER) AS bytes, event_type
FROM messages WHERE octet_length("value") >= 2048
