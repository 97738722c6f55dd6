-- uses: decoded_messages
-- Lateness of arrival after event time in seven bands.
, lateness AS (SELECT (epoch_us(kafka_ts) - epoch_us(event_ts)) / 1e6 AS late FROM events)
, bands(band, lo, hi, ord) AS (VALUES ('early', NULL, 0.0, 1), ('0-1s', 0.0, 1.0, 2), ('1s-1m', 1.0, 60.0, 3),
    ('1m-10m', 60.0, 600.0, 4), ('10m-1h', 600.0, 3600.0, 5), ('1h-1d', 3600.0, 86400.0, 6), ('1d+', 86400.0, NULL, 7))
SELECT b.band, count(l.late) AS events,
       CASE WHEN (SELECT count(*) FROM lateness) > 0 THEN count(l.late) / (SELECT count(*) FROM lateness) ELSE 0.0 END AS share,
       max(l.late) AS max_lateness_s
FROM bands b LEFT JOIN lateness l
  ON (b.lo IS NULL OR l.late >= b.lo) AND (b.hi IS NULL OR l.late < b.hi)
GROUP BY b.band, b.ord ORDER BY b.ord
