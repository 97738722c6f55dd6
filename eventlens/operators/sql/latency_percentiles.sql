-- Exact p50, p95, p99 of group mean latency per run at rank min(floor(n*p/100), n-1).
WITH vals AS (
    SELECT run_id, mean_latency_ms AS v,
           row_number() OVER (PARTITION BY run_id ORDER BY mean_latency_ms) - 1 AS r,
           count(*) OVER (PARTITION BY run_id) AS n
    FROM write_probes WHERE mean_latency_ms IS NOT NULL
)
SELECT run_id, any_value(n) AS samples,
       max(v) FILTER (WHERE r = least(n * 50 // 100, n - 1)) AS p50_ms,
       max(v) FILTER (WHERE r = least(n * 95 // 100, n - 1)) AS p95_ms,
       max(v) FILTER (WHERE r = least(n * 99 // 100, n - 1)) AS p99_ms,
       max(v) FILTER (WHERE r = least(n * 99 // 100, n - 1)) <= 50 AS passed
FROM vals GROUP BY run_id
