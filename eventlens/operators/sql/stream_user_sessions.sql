-- uses: decoded_messages
-- One row per (user_id, session_id) of page views and purchases.
SELECT user_id, session_id, min(event_ts) AS started_at, max(event_ts) AS ended_at,
       CAST(count(*) FILTER (WHERE event_type = 'pageview') AS INTEGER) AS page_count,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS INTEGER) AS purchase_count,
       CAST(coalesce(sum(duration_ms) FILTER (WHERE event_type = 'pageview'), 0) AS BIGINT) AS total_duration_ms,
       coalesce(sum(amount_usd) FILTER (WHERE event_type = 'purchase'), 0.0) AS total_spent_usd,
       arg_max(page, (event_ts, page)) FILTER (WHERE event_type = 'pageview' AND page IS NOT NULL) AS last_page
FROM events
WHERE event_type IN ('pageview', 'purchase') AND user_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY user_id, session_id
