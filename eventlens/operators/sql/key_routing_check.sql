-- uses: decoded_messages
-- Valid events whose message key is not their routing key.
SELECT topic, "partition", "offset", event_type, try(decode("key")) AS "key",
       CASE WHEN event_type = 'system_error' THEN service ELSE user_id END AS expected_key
FROM events
WHERE try(decode("key")) IS DISTINCT FROM (CASE WHEN event_type = 'system_error' THEN service ELSE user_id END)
