-- uses: current_metrics
-- Regions ranked by event count over the 24 hours before 2026-04-27 19:00.
, grouped AS (
    SELECT region AS "key", CAST(coalesce(sum(event_count), 0) AS DOUBLE) AS value FROM current_metrics
    WHERE region IS NOT NULL AND window_start BETWEEN TIMESTAMP '2026-04-26 19:00:00' AND TIMESTAMP '2026-04-27 19:00:00'
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, "key" ASC) AS INTEGER) AS rank, "key", value
FROM grouped ORDER BY rank LIMIT 10
