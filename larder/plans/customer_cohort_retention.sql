-- Customers of each first-order month active in each later month.
WITH first AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
               FROM silver_fact_orders GROUP BY customer_id),
     active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month
                FROM silver_fact_orders),
     sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM first GROUP BY cohort_month)
SELECT f.cohort_month, a.order_month,
       CAST(date_diff('month', f.cohort_month, a.order_month) AS INTEGER) AS months_since_first,
       CAST(count(*) AS BIGINT) AS active_customers, CAST(s.cohort_customers AS BIGINT) AS cohort_customers,
       round(count(*) / s.cohort_customers, 4) AS retention
FROM active a JOIN first f ON f.customer_id = a.customer_id JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, a.order_month, s.cohort_customers
