-- Daily orders, revenue and customers per restaurant.
SELECT restaurant_id, order_date, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(total_amount) AS DECIMAL(18, 2)) AS total_revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM silver_fact_orders GROUP BY restaurant_id, order_date
