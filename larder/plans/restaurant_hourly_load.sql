-- Orders, revenue and active days per restaurant and hour of day.
SELECT restaurant_id, order_hour, orders, revenue, active_days,
       CAST(CAST((orders * 200 + active_days) // (2 * active_days) AS DECIMAL(18, 0)) / 100 AS DECIMAL(10, 2))
         AS orders_per_active_day
FROM (SELECT restaurant_id, order_hour, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
             CAST(sum(total_amount) AS DECIMAL(18, 2)) AS revenue,
             CAST(count(DISTINCT order_date) AS BIGINT) AS active_days
      FROM silver_fact_orders GROUP BY restaurant_id, order_hour)
