-- uses: decoded_messages
-- Five most frequent messages per service.
, grouped AS (
    SELECT region AS service, message, count(*) AS errors, max(event_ts) AS last_seen
    FROM events WHERE event_type = 'system_error' AND message IS NOT NULL GROUP BY ALL
)
SELECT service, CAST(rank AS INTEGER) AS rank, message, errors, last_seen FROM (
    SELECT *, row_number() OVER (PARTITION BY service ORDER BY errors DESC, message ASC) AS rank FROM grouped
) WHERE rank <= 5
