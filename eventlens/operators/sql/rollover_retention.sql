-- uses: current_metrics
-- Daily segments of the revision log and their retention action at 2026-04-15.
SELECT CAST(updated_at AS DATE) AS segment_date, count(*) AS "rows", min(updated_at) AS first_write, max(updated_at) AS last_write,
       CASE WHEN CAST(updated_at AS DATE) + INTERVAL 1 DAY + INTERVAL 90 DAY <= TIMESTAMP '2026-04-15 00:00:00'
            THEN 'delete' ELSE 'keep' END AS action
FROM revisions GROUP BY 1
