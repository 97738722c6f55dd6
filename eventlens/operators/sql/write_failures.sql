-- Failed writes per load run and target table.
SELECT run_id, target_table, count(*) AS groups, CAST(sum(rows_written) AS BIGINT) AS "rows", CAST(sum(failed_rows) AS BIGINT) AS failed,
       CASE WHEN sum(rows_written) > 0 THEN sum(failed_rows) / sum(rows_written) ELSE 0.0 END AS failure_rate
FROM write_probes GROUP BY ALL
