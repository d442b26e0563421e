-- Order lines passing the line rules, with the feed kept.
SELECT * FROM order_line_columns
WHERE coalesce(order_id IS NOT NULL AND order_timestamp IS NOT NULL AND order_date IS NOT NULL
               AND restaurant_id IS NOT NULL AND item_id IS NOT NULL AND item_name IS NOT NULL
               AND category IS NOT NULL AND quantity > 0 AND unit_price > 0 AND subtotal > 0, false)
