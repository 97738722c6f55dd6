-- uses: decoded_messages
-- Sessions per length band with share and mean pages and purchases.
, sessions AS (
    SELECT user_id, session_id, min(event_ts) AS started_at, max(event_ts) AS ended_at,
           count(*) FILTER (WHERE event_type = 'pageview') AS page_count,
           count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
    FROM events
    WHERE event_type IN ('pageview', 'purchase') AND user_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY user_id, session_id
)
, banded AS (
    SELECT *, CASE
        WHEN page_count + purchase_count = 1 THEN 'single event'
        WHEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 < 60 THEN 'under 1m'
        WHEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 < 300 THEN '1m-5m'
        WHEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 < 1800 THEN '5m-30m'
        WHEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 < 7200 THEN '30m-2h'
        ELSE '2h+' END AS band
    FROM sessions
)
, bands(band, ord) AS (VALUES ('single event', 1), ('under 1m', 2), ('1m-5m', 3), ('5m-30m', 4), ('30m-2h', 5), ('2h+', 6))
SELECT b.band, count(s.band) AS sessions,
       CASE WHEN (SELECT count(*) FROM sessions) > 0 THEN count(s.band) / (SELECT count(*) FROM sessions) ELSE 0.0 END AS share,
       avg(s.page_count) AS avg_pages, avg(s.purchase_count) AS avg_purchases
FROM bands b LEFT JOIN banded s ON s.band = b.band
GROUP BY b.band, b.ord ORDER BY b.ord
