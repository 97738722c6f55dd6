-- uses: current_metrics
-- Summed revisions against latest revisions per type and window date.
, every AS (SELECT event_type, CAST(window_start AS DATE) AS window_date, sum(event_count) AS all_revisions FROM revisions GROUP BY ALL)
, latest AS (SELECT event_type, CAST(window_start AS DATE) AS window_date, sum(event_count) AS latest FROM current_metrics GROUP BY ALL)
SELECT e.event_type, e.window_date, CAST(e.all_revisions AS BIGINT) AS all_revisions, CAST(l.latest AS BIGINT) AS latest,
       e.all_revisions / l.latest AS inflation
FROM every e JOIN latest l ON e.event_type = l.event_type AND e.window_date = l.window_date
