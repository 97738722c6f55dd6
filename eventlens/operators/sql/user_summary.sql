-- uses: decoded_messages
-- Per-user activity profile.
SELECT user_id, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
       count(*) FILTER (WHERE event_type = 'pageview') AS pageviews,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT session_id) AS sessions,
       coalesce(sum(amount_usd) FILTER (WHERE event_type = 'purchase'), 0.0) AS spent_usd
FROM events WHERE user_id IS NOT NULL GROUP BY user_id
