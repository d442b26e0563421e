-- The exported history read back equals the history table.
SELECT order_id, "timestamp", restaurant_id, customer_id, order_type, items, total_amount, payment_method,
       order_status, created_at
FROM order_history
