-- uses: decoded_messages
-- Hours whose event count departs from the mean of the same hour on the 7 days before.
, counts AS (SELECT event_type, date_trunc('hour', event_ts) AS h, count(*) AS n FROM events GROUP BY 1, 2)
, hours AS (
    SELECT unnest(generate_series(min(h) + INTERVAL 7 DAY, max(h) - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h FROM counts
)
, judged AS (
    SELECT t.event_type, hours.h, coalesce(sum(c.n) FILTER (WHERE c.h = hours.h), 0) AS events,
           coalesce(sum(c.n) FILTER (WHERE c.h < hours.h), 0) / 7.0 AS expected
    FROM hours CROSS JOIN (SELECT DISTINCT event_type FROM counts) t
    LEFT JOIN counts c ON c.event_type = t.event_type AND c.h BETWEEN hours.h - INTERVAL 7 DAY AND hours.h AND hour(c.h) = hour(hours.h)
    GROUP BY 1, 2
)
SELECT event_type, h AS hour_start, CAST(events AS BIGINT) AS events, CAST(expected AS DOUBLE) AS expected,
       CASE WHEN events > expected THEN 'high' ELSE 'low' END AS direction
FROM judged WHERE abs(events - expected) > 3 * sqrt(greatest(expected, 1))
