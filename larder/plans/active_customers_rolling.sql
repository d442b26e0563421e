-- Different customers in the days up to each date with orders.
WITH days AS (SELECT DISTINCT order_date, customer_id FROM silver_fact_orders)
SELECT d.order_date,
       count(DISTINCT customer_id) FILTER (v.order_date = d.order_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (v.order_date > d.order_date - 7) AS active_7d,
       count(DISTINCT customer_id) FILTER (v.order_date > d.order_date - 30) AS active_30d,
       count(DISTINCT customer_id) FILTER (v.order_date > d.order_date - 90) AS active_90d,
       count(DISTINCT customer_id) AS active_365d
FROM (SELECT DISTINCT order_date FROM days) d JOIN days v ON v.order_date BETWEEN d.order_date - 364 AND d.order_date
GROUP BY 1
