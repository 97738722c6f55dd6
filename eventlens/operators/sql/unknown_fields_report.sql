-- uses: decoded_messages
-- Payload fields outside the declared schema.
, keyed AS (SELECT kafka_ts, unnest(list_distinct(json_keys(js))) AS field FROM messages WHERE is_object)
SELECT field, count(*) AS messages, min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen
FROM keyed
WHERE field NOT IN ('event_type', 'timestamp', 'user_id', 'session_id', 'page', 'duration_ms', 'item_id',
                    'amount_usd', 'region', 'service', 'error_code', 'message', 'severity')
GROUP BY field
