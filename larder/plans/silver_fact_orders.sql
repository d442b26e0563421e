-- Silver order fact: rows passing all eight order rules.
SELECT order_id, order_timestamp, order_date, order_hour, day_of_week, is_weekend, restaurant_id,
       customer_id, order_type, item_count, total_amount, payment_method, order_status
FROM fact_orders_all
