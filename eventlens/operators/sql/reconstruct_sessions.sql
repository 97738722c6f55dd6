-- uses: decoded_messages
-- Visits per user, each ended by more than 30 minutes without activity.
, activity AS (
    SELECT *, coalesce(event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) > INTERVAL 30 MINUTE, true) AS starts
    FROM events WHERE event_type IN ('pageview', 'purchase') AND user_id IS NOT NULL
)
, numbered AS (
    SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user_id ORDER BY event_ts RANGE UNBOUNDED PRECEDING) AS visit_no FROM activity
)
SELECT user_id, CAST(visit_no AS INTEGER) AS visit_no, min(event_ts) AS started_at, max(event_ts) AS ended_at,
       count(*) FILTER (WHERE event_type = 'pageview') AS pageviews, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT session_id) AS session_ids,
       coalesce(sum(amount_usd) FILTER (WHERE event_type = 'purchase'), 0) AS spent_usd,
       (min({'t': event_ts, 'p': page}) FILTER (WHERE event_type = 'pageview' AND page IS NOT NULL)).p AS entry_page,
       (max({'t': event_ts, 'p': page}) FILTER (WHERE event_type = 'pageview' AND page IS NOT NULL)).p AS exit_page
FROM numbered GROUP BY 1, 2
