-- Each pushed KPI snapshot as a chart point.
SELECT api_node, ts AT TIME ZONE 'UTC' AS ts,
       CAST(coalesce(event_type_counts['pageview'], 0) AS BIGINT) AS pageview,
       CAST(coalesce(event_type_counts['purchase'], 0) AS BIGINT) AS purchase,
       CAST(coalesce(event_type_counts['system_error'], 0) AS BIGINT) AS system_error,
       CAST(coalesce(list_sum(map_values(event_type_counts)), 0) AS BIGINT) AS total,
       error_rate, purchase_total_usd AS purchase_usd
FROM kpi_snapshots
