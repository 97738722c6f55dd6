-- uses: current_metrics
-- Keys whose last revision came more than 10 minutes after the window closed.
, per_key AS (SELECT event_type, region, window_start, count(*) AS revisions FROM revisions GROUP BY ALL)
SELECT c.event_type, c.region, c.window_start, p.revisions, c.updated_at AS last_update,
       (epoch_us(c.updated_at) - epoch_us(c.window_end)) / 1e6 AS lateness_s, c.event_count AS final_count
FROM current_metrics c JOIN per_key p
  ON c.event_type = p.event_type AND c.region IS NOT DISTINCT FROM p.region AND c.window_start = p.window_start
WHERE c.updated_at > c.window_end + INTERVAL 10 MINUTE
