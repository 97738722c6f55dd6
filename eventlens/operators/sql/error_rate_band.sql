-- Gauge value and health band of each snapshot's error rate.
SELECT api_node, ts AT TIME ZONE 'UTC' AS ts, error_rate, least(greatest(error_rate, 0.0), 20.0) AS gauge,
       CASE WHEN least(greatest(error_rate, 0.0), 20.0) < 5 THEN 'ok'
            WHEN least(greatest(error_rate, 0.0), 20.0) < 10 THEN 'warning' ELSE 'critical' END AS band
FROM kpi_snapshots
