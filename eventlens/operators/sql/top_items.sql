-- uses: decoded_messages
-- Ten best-selling items by revenue.
SELECT CAST(row_number() OVER (ORDER BY coalesce(sum(amount_usd), 0.0) DESC, count(*) DESC, item_id ASC) AS INTEGER) AS rank,
       item_id, count(*) AS purchases, coalesce(sum(amount_usd), 0.0) AS revenue_usd
FROM events WHERE event_type = 'purchase' AND item_id IS NOT NULL
GROUP BY item_id ORDER BY rank LIMIT 10
