-- Pauses longer than 1.5 s between consecutive distinct push times per API node.
WITH times AS (SELECT DISTINCT api_node, ts AT TIME ZONE 'UTC' AS ts FROM kpi_snapshots)
, pairs AS (SELECT api_node, lag(ts) OVER (PARTITION BY api_node ORDER BY ts) AS gap_start, ts AS gap_end FROM times)
SELECT api_node, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s
FROM pairs WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 1.5
