-- Customer 360 profile as of 2025-10-01.
WITH stats AS (
  SELECT customer_id, count(DISTINCT order_id) AS total_orders, sum(total_amount) AS spend,
         count(*) AS n, max(order_date) AS last_order_date
  FROM silver_fact_orders GROUP BY customer_id
), rev AS (
  SELECT customer_id, count(DISTINCT review_id) AS total_reviews, sum(rating) AS rsum, count(rating) AS rn
  FROM valid_reviews GROUP BY customer_id
), fav_r AS (
  SELECT customer_id, restaurant_id FROM (
    SELECT customer_id, restaurant_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(DISTINCT order_id) DESC, restaurant_id) AS k
    FROM silver_fact_orders GROUP BY customer_id, restaurant_id) WHERE k = 1
), fav_i AS (
  SELECT customer_id, item_name FROM (
    SELECT o.customer_id, i.item_name,
           row_number() OVER (PARTITION BY o.customer_id ORDER BY sum(i.quantity) DESC, i.item_name) AS k
    FROM silver_fact_orders o JOIN silver_fact_order_items i ON o.order_id = i.order_id
    GROUP BY o.customer_id, i.item_name) WHERE k = 1
)
SELECT c.customer_id, c.name AS customer_name, c.email, c.city, c.join_date,
       CAST(coalesce(s.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(s.spend, 0) AS DECIMAL(12, 2)) AS lifetime_spend,
       CAST(coalesce(CAST((CAST(s.spend * 100 AS BIGINT) * 2 + s.n) // (2 * s.n) AS DECIMAL(18, 0)) / 100, 0)
            AS DECIMAL(10, 2)) AS avg_order_value,
       s.last_order_date,
       CASE WHEN coalesce(s.spend, 0) >= 5000 THEN 'Platinum' WHEN coalesce(s.spend, 0) >= 2000 THEN 'Gold'
            WHEN coalesce(s.spend, 0) >= 500 THEN 'Silver' ELSE 'Bronze' END AS loyalty_tier,
       r.name AS favorite_restaurant,
       fi.item_name AS favorite_item,
       CAST(coalesce(CAST((CAST(v.rsum AS BIGINT) * 200 + v.rn) // (2 * v.rn) AS DECIMAL(18, 0)) / 100, 0)
            AS DECIMAL(3, 2)) AS avg_rating_given,
       CAST(coalesce(v.total_reviews, 0) AS BIGINT) AS total_reviews,
       coalesce(s.spend, 0) >= 5000 AS is_vip,
       coalesce(date_diff('day', s.last_order_date, DATE '2025-10-01') >= 90, false) AS is_at_risk
FROM dim_customers c
LEFT JOIN stats s ON s.customer_id = c.customer_id
LEFT JOIN rev v ON v.customer_id = c.customer_id
LEFT JOIN fav_r f ON f.customer_id = c.customer_id
LEFT JOIN dim_restaurants r ON r.restaurant_id = f.restaurant_id
LEFT JOIN fav_i fi ON fi.customer_id = c.customer_id
