-- Headline sales figures over all dates.
WITH t AS (
  SELECT count(DISTINCT order_id) AS total_orders, sum(total_amount) AS revenue,
         count(DISTINCT customer_id) AS unique_customers
  FROM silver_fact_orders
), a AS (
  SELECT count(*) AS active_customers
  FROM (SELECT customer_id, max(order_date) AS d FROM silver_fact_orders GROUP BY customer_id)
)
SELECT CAST(total_orders AS BIGINT) AS total_orders,
       CAST(coalesce(revenue, 0) AS DECIMAL(18, 2)) AS total_revenue,
       CASE WHEN total_orders > 0 THEN CAST(CAST((CAST(revenue * 100 AS BIGINT) * 2 + total_orders)
            // (2 * total_orders) AS DECIMAL(38, 0)) / 100 AS DECIMAL(18, 2)) END AS avg_order_value,
       CAST(unique_customers AS BIGINT) AS unique_customers,
       CAST(active_customers AS BIGINT) AS active_customers
FROM t, a
