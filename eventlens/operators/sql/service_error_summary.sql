-- uses: decoded_messages
-- Errors per date, service and error code, by exact severity.
SELECT CAST(event_ts AS DATE) AS event_date, region AS service, error_code, count(*) AS errors,
       count(*) FILTER (WHERE severity = 'info') AS info,
       count(*) FILTER (WHERE severity = 'warning') AS warning,
       count(*) FILTER (WHERE severity = 'error') AS error,
       count(*) FILTER (WHERE severity = 'critical') AS critical
FROM events WHERE event_type = 'system_error' GROUP BY ALL
