-- Revenue and distinct orders per order type as stored.
SELECT order_type, CAST(sum(total_amount) AS DECIMAL(18, 2)) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM silver_fact_orders GROUP BY order_type
