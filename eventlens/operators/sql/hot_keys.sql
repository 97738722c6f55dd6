-- uses: decoded_messages
-- Twenty keys carrying the most messages.
, per_key AS (SELECT try(decode("key")) AS "key", count(*) AS messages FROM messages GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, "key" ASC NULLS LAST) AS INTEGER) AS rank, "key", messages,
       messages / (SELECT sum(messages) FROM per_key) AS share
FROM per_key ORDER BY rank LIMIT 20
