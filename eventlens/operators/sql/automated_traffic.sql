-- uses: decoded_messages
-- Daily figures without users whose median page view is shorter than a second.
, automated AS (
    SELECT user_id FROM events WHERE event_type = 'pageview' AND user_id IS NOT NULL AND duration_ms IS NOT NULL
    GROUP BY user_id HAVING count(*) >= 20 AND median(duration_ms) < 1000
)
, marked AS (
    SELECT *, user_id IS NOT NULL AND user_id IN (FROM automated) AS machine FROM events WHERE event_type IN ('pageview', 'purchase')
)
SELECT CAST(event_ts AS DATE) AS event_date, count(*) FILTER (WHERE machine) AS automated_events,
       count(*) FILTER (WHERE NOT machine AND event_type = 'pageview') AS pageviews,
       count(*) FILTER (WHERE NOT machine AND event_type = 'purchase') AS purchases,
       coalesce(sum(amount_usd) FILTER (WHERE NOT machine AND event_type = 'purchase'), 0) AS revenue_usd,
       count(DISTINCT user_id) FILTER (WHERE NOT machine) AS people
FROM marked GROUP BY ALL
