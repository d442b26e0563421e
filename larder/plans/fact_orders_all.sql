-- Order fact rows passing the rules, with the feed and raw values kept.
SELECT * FROM order_fact_columns
WHERE coalesce(order_id IS NOT NULL AND order_timestamp IS NOT NULL AND customer_id IS NOT NULL
               AND restaurant_id IS NOT NULL AND item_count > 0 AND total_amount > 0
               AND payment_method IN ('cash', 'card', 'wallet')
               AND order_status IN ('completed', 'delivered', 'ready', 'pending', 'preparing', 'confirmed'),
               false)
