-- Daily sales summary; the mean is computed in whole cents, rounded half-up.
SELECT order_date,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(total_amount) AS DECIMAL(12, 2)) AS total_revenue,
       CAST(CAST((CAST(sum(total_amount) * 100 AS BIGINT) * 2 + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) / 100
            AS DECIMAL(10, 2)) AS avg_order_value,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(DISTINCT restaurant_id) AS BIGINT) AS unique_restaurants,
       CAST(count_if(coalesce(order_type = 'dine_in', false)) AS BIGINT) AS dine_in_orders,
       CAST(count_if(coalesce(order_type = 'takeaway', false)) AS BIGINT) AS takeaway_orders,
       CAST(count_if(coalesce(order_type = 'delivery', false)) AS BIGINT) AS delivery_orders
FROM silver_fact_orders
GROUP BY order_date
