-- Distinct broker messages decoded by the event contract: payload fields typed
-- (a value of the wrong JSON type is NULL), event time in UTC, reject reason.
WITH raw_messages AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS kafka_ts, "key", "value"
    FROM event_messages
),
texts AS (
    SELECT *, CASE WHEN "value" IS NOT NULL THEN try(decode("value")) END AS txt FROM raw_messages
),
parsed AS (
    SELECT *, CASE WHEN coalesce(json_valid(txt), false) THEN txt END AS js FROM texts
),
objects AS (
    SELECT * REPLACE (CASE WHEN coalesce(json_type(js) = 'OBJECT', false) THEN js END AS js),
           coalesce(json_type(js) = 'OBJECT', false) AS is_object
    FROM parsed
),
fields AS (
    SELECT
        topic, "partition", "offset", kafka_ts, "key", "value", txt, js, is_object,
        CASE WHEN json_type(js, '$.event_type') = 'VARCHAR' THEN js ->> '$.event_type' END AS event_type,
        CASE WHEN json_type(js, '$.timestamp') = 'VARCHAR' THEN js ->> '$.timestamp' END AS ts_text,
        CASE WHEN json_type(js, '$.user_id') = 'VARCHAR' THEN js ->> '$.user_id' END AS user_id,
        CASE WHEN json_type(js, '$.session_id') = 'VARCHAR' THEN js ->> '$.session_id' END AS session_id,
        CASE WHEN json_type(js, '$.page') = 'VARCHAR' THEN js ->> '$.page' END AS page,
        CASE WHEN json_type(js, '$.duration_ms') IN ('BIGINT', 'UBIGINT') THEN try_cast(js ->> '$.duration_ms' AS INTEGER) END AS duration_ms,
        CASE WHEN json_type(js, '$.item_id') = 'VARCHAR' THEN js ->> '$.item_id' END AS item_id,
        CASE WHEN json_type(js, '$.amount_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(js ->> '$.amount_usd' AS DOUBLE) END AS amount_usd,
        CASE WHEN json_type(js, '$.region') = 'VARCHAR' THEN js ->> '$.region' END AS payload_region,
        CASE WHEN json_type(js, '$.service') = 'VARCHAR' THEN js ->> '$.service' END AS service,
        CASE WHEN json_type(js, '$.error_code') IN ('BIGINT', 'UBIGINT') THEN try_cast(js ->> '$.error_code' AS INTEGER) END AS error_code,
        CASE WHEN json_type(js, '$.message') = 'VARCHAR' THEN js ->> '$.message' END AS message,
        CASE WHEN json_type(js, '$.severity') = 'VARCHAR' THEN js ->> '$.severity' END AS severity
    FROM objects
),
timed AS (
    SELECT *,
        CASE
            WHEN NOT regexp_matches(ts_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN NULL
            WHEN regexp_matches(ts_text, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN try_cast(ts_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            ELSE try_cast(ts_text AS TIMESTAMP)
        END AS event_ts
    FROM fields
),
messages AS (
    SELECT *,
        CASE
            WHEN NOT is_object THEN 'malformed_json'
            WHEN event_type IS NULL THEN 'missing_event_type'
            WHEN event_type NOT IN ('pageview', 'purchase', 'system_error') THEN 'unknown_event_type'
            WHEN event_ts IS NULL THEN 'bad_timestamp'
        END AS reject_reason,
        coalesce(CASE WHEN event_type = 'system_error' THEN service ELSE payload_region END, 'unknown') AS region
    FROM timed
),
events AS (
    SELECT topic, "partition", "offset", kafka_ts, event_ts, event_type, user_id, session_id, page, duration_ms,
           item_id, amount_usd, region, service, error_code, message, severity, payload_region, "key"
    FROM messages WHERE reject_reason IS NULL
),
dead AS (
    SELECT topic, "partition", "offset", kafka_ts, reject_reason, "value" AS raw_value
    FROM messages WHERE reject_reason IS NOT NULL
)
