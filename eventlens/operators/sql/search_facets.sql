-- uses: decoded_messages
-- Events that hold the token 'upstream', by date, event type, region and severity.
, matches AS (
    SELECT * FROM events
    WHERE list_contains(list_concat(string_split_regex(lower(coalesce(message, '')), '\s+'),
                                    string_split_regex(lower(coalesce(page, '')), '\s+')), 'upstream')
)
, facets AS (
    SELECT 'event_date' AS facet, strftime(event_ts, '%Y-%m-%d') AS value, event_ts FROM matches
    UNION ALL SELECT 'event_type', event_type, event_ts FROM matches
    UNION ALL SELECT 'region', region, event_ts FROM matches
    UNION ALL SELECT 'severity', severity, event_ts FROM matches
)
SELECT facet, value, count(*) AS events, max(event_ts) AS last_seen FROM facets WHERE value IS NOT NULL GROUP BY ALL
