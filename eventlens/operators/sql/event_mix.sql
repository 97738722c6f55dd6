-- uses: decoded_messages
-- Share of each event type beside the expected mix.
, expected(event_type, expected_share) AS (VALUES ('pageview', 0.70), ('purchase', 0.20), ('system_error', 0.10))
, counts AS (
    SELECT x.event_type, CAST(x.expected_share AS DOUBLE) AS expected_share,
           (SELECT count(*) FROM events e WHERE e.event_type = x.event_type) AS events
    FROM expected x
)
SELECT event_type, events,
       CASE WHEN sum(events) OVER () > 0 THEN events / sum(events) OVER () ELSE 0.0 END AS share,
       expected_share,
       CASE WHEN sum(events) OVER () > 0 THEN events / sum(events) OVER () ELSE 0.0 END - expected_share AS deviation
FROM counts
