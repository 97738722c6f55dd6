-- uses: decoded_messages
-- Ten most viewed pages with mean duration.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, page ASC) AS INTEGER) AS rank, page,
       count(*) AS views, avg(duration_ms) AS avg_duration_ms
FROM events WHERE event_type = 'pageview' AND page IS NOT NULL
GROUP BY page ORDER BY rank LIMIT 10
