-- uses: decoded_messages
-- Valid events, one per distinct message.
SELECT topic, "partition", "offset", kafka_ts, event_ts, event_type, user_id, session_id, page, duration_ms,
       item_id, amount_usd, region, service, error_code, message, severity
FROM events
