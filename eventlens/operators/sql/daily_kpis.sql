-- uses: decoded_messages
-- Daily business report.
SELECT CAST(event_ts AS DATE) AS event_date,
       count(*) FILTER (WHERE event_type = 'pageview') AS pageviews,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(*) FILTER (WHERE event_type = 'system_error') AS errors,
       coalesce(sum(amount_usd) FILTER (WHERE event_type = 'purchase'), 0.0) AS revenue_usd,
       ((count(*) FILTER (WHERE event_type = 'system_error')) * 20000 + count(*)) // (2 * count(*)) / 100.0 AS error_rate,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT session_id) AS sessions
FROM events GROUP BY ALL
