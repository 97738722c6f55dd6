-- Rows written per second of each load run against 10,000 rows/s.
WITH runs AS (
    SELECT run_id, CAST(sum(rows_written) - sum(failed_rows) AS BIGINT) AS "rows",
           greatest((epoch_us(max(started_at)) - epoch_us(min(started_at))) / 1e6, 1.0) AS span_s
    FROM write_probes GROUP BY run_id
)
SELECT run_id, "rows", span_s, "rows" / span_s AS rows_per_s, "rows" / span_s >= 10000 AS met FROM runs
