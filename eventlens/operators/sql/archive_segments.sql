WITH messages AS (SELECT DISTINCT topic, partition, "offset", timestamp, coalesce(octet_length(value), 0) AS size FROM event_messages),
placed AS (
    SELECT *, CAST(timestamp AS DATE) AS segment_date,
           1 + coalesce(sum(size) OVER (PARTITION BY CAST(timestamp AS DATE) ORDER BY timestamp, topic, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) // 50000 AS segment_no
    FROM messages
)
SELECT segment_date, segment_no, count(*) AS messages, sum(size) AS bytes, min(timestamp) AS first_arrival, max(timestamp) AS last_arrival,
       CASE WHEN segment_date + INTERVAL 91 DAY <= TIMESTAMP '2026-08-10 00:00:00' THEN 'delete' ELSE 'keep' END AS action
FROM placed GROUP BY segment_date, segment_no
