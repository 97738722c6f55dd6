-- uses: decoded_messages
-- Users reaching page view, then a purchase strictly later.
, step1 AS (
    SELECT user_id, min(event_ts) AS t FROM events WHERE user_id IS NOT NULL AND event_type = 'pageview' GROUP BY user_id
)
, step2 AS (
    SELECT e.user_id, min(e.event_ts) AS t FROM events e JOIN step1 s ON e.user_id = s.user_id
    WHERE e.event_type = 'purchase' AND e.event_ts > s.t GROUP BY e.user_id
)
, counts AS (
    SELECT 1 AS step, 'pageview' AS event_type, (SELECT count(*) FROM step1) AS users
    UNION ALL
    SELECT 2, 'purchase', (SELECT count(*) FROM step2)
)
SELECT CAST(step AS INTEGER) AS step, event_type, CAST(users AS BIGINT) AS users,
       CASE WHEN step = 1 THEN 1.0
            WHEN lag(users) OVER (ORDER BY step) > 0 THEN users / lag(users) OVER (ORDER BY step) END AS rate
FROM counts ORDER BY step
