-- Silver lines whose order id matches no silver order.
SELECT * FROM silver_fact_order_items i
WHERE NOT EXISTS (SELECT 1 FROM silver_fact_orders o WHERE o.order_id = i.order_id)
