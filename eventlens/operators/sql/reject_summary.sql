-- uses: decoded_messages
-- Rejected messages per arrival date and reason, with their share of that date.
, arrived AS (SELECT CAST(kafka_ts AS DATE) AS arrival_date, count(*) AS n FROM messages GROUP BY 1)
SELECT CAST(d.kafka_ts AS DATE) AS arrival_date, d.reject_reason, count(*) AS rejected,
       count(*) / any_value(a.n) AS share
FROM dead d JOIN arrived a ON CAST(d.kafka_ts AS DATE) = a.arrival_date
GROUP BY 1, 2
