-- Monthly orders, revenue and restaurants per normalised city.
SELECT lower(regexp_replace(r.city, '^\s+|\s+$', '', 'g')) AS city,
       CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
       CAST(sum(o.total_amount) AS DECIMAL(18, 2)) AS total_revenue,
       CAST(count(DISTINCT o.restaurant_id) AS BIGINT) AS restaurants
FROM silver_fact_orders o JOIN dim_restaurants r ON r.restaurant_id = o.restaurant_id
GROUP BY 1, 2
