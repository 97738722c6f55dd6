-- uses: decoded_messages
-- Failures per rule of the event contract, over distinct JSON-object messages.
, checked AS (
    SELECT *, coalesce(event_type IN ('pageview', 'purchase', 'system_error'), false) AS known FROM messages WHERE is_object
)
, failures AS (
    SELECT
        count(*) FILTER (WHERE NOT known) AS event_type_known,
        count(*) FILTER (WHERE known AND NOT coalesce(event_ts IS NOT NULL AND (ts_text LIKE '%Z' OR ts_text LIKE '%+00:00'), false)) AS timestamp_utc,
        count(*) FILTER (WHERE known AND event_type IN ('pageview', 'purchase') AND NOT coalesce(regexp_full_match(user_id, 'u-[0-9a-f]{12}'), false)) AS user_id_format,
        count(*) FILTER (WHERE known AND event_type IN ('pageview', 'purchase') AND NOT coalesce(regexp_full_match(session_id, 's-[0-9a-f]{12}'), false)) AS session_id_format,
        count(*) FILTER (WHERE event_type = 'pageview' AND page IS NULL) AS page_present,
        count(*) FILTER (WHERE event_type = 'pageview' AND NOT coalesce(duration_ms BETWEEN 0 AND 300000, false)) AS duration_range,
        count(*) FILTER (WHERE event_type = 'purchase' AND NOT coalesce(regexp_full_match(item_id, 'item-[0-9]+'), false)) AS item_id_format,
        count(*) FILTER (WHERE event_type = 'purchase' AND NOT coalesce(amount_usd BETWEEN 0.01 AND 9999.99, false)) AS amount_range,
        count(*) FILTER (WHERE event_type = 'purchase' AND NOT coalesce(payload_region IN ('us-east', 'us-west', 'eu-west', 'ap-south'), false)) AS region_known,
        count(*) FILTER (WHERE event_type = 'system_error' AND NOT coalesce(service IN ('api-gateway', 'payment-svc', 'auth-svc', 'search-svc'), false)) AS service_known,
        count(*) FILTER (WHERE event_type = 'system_error' AND NOT coalesce(error_code BETWEEN 400 AND 599, false)) AS error_code_range,
        count(*) FILTER (WHERE event_type = 'system_error' AND NOT coalesce(severity IN ('info', 'warning', 'error', 'critical'), false)) AS severity_known
    FROM checked
)
SELECT rule, CAST(failures AS BIGINT) AS failures FROM failures
UNPIVOT (failures FOR rule IN (event_type_known, timestamp_utc, user_id_format, session_id_format, page_present,
    duration_range, item_id_format, amount_range, region_known, service_known, error_code_range, severity_known))
