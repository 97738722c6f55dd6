-- The last 60 chart points per API node, numbered from the oldest.
WITH points AS (
    SELECT api_node, ts AT TIME ZONE 'UTC' AS ts,
           CAST(coalesce(event_type_counts['pageview'], 0) AS BIGINT) AS pageview,
           CAST(coalesce(event_type_counts['purchase'], 0) AS BIGINT) AS purchase,
           CAST(coalesce(event_type_counts['system_error'], 0) AS BIGINT) AS system_error,
           CAST(coalesce(list_sum(map_values(event_type_counts)), 0) AS BIGINT) AS total,
           error_rate, purchase_total_usd AS purchase_usd
    FROM kpi_snapshots
)
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY api_node ORDER BY ts DESC, total DESC, error_rate DESC, purchase_usd DESC) AS pos FROM points
)
, kept AS (SELECT *, count(*) OVER (PARTITION BY api_node) AS n FROM ranked WHERE pos <= 60)
SELECT api_node, CAST(n - pos + 1 AS INTEGER) AS seq, ts, pageview, purchase, system_error, total, error_rate, purchase_usd FROM kept
