-- uses: decoded_messages
-- Events whose message or page holds the token 'upstream', newest first, 50 at most.
SELECT topic, "partition", "offset", event_ts, event_type, page, message
FROM events
WHERE list_contains(list_concat(string_split_regex(lower(coalesce(message, '')), '\s+'),
                                string_split_regex(lower(coalesce(page, '')), '\s+')), 'upstream')
ORDER BY event_ts DESC, topic, "partition", "offset"
LIMIT 50
