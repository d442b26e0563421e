-- History export renamed like the live feed.
SELECT order_id, "timestamp" AS order_timestamp, restaurant_id, customer_id, order_type, items,
       total_amount, payment_method, order_status
FROM order_history
