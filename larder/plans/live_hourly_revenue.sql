-- Distinct orders and revenue per restaurant and UTC hour, over live silver rows.
SELECT restaurant_id, date_trunc('hour', order_timestamp) AS window_start,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(total_amount) AS DECIMAL(18, 2)) AS revenue
FROM fact_orders_all WHERE feed = 'live'
GROUP BY 1, 2
