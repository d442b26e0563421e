-- Sales and review health per dimension restaurant.
SELECT r.restaurant_id, r.name AS restaurant_name, r.city,
       CAST(coalesce(o.n, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(o.revenue, 0) AS DECIMAL(18, 2)) AS total_revenue,
       CAST(coalesce(v.n, 0) AS BIGINT) AS total_reviews,
       CAST(coalesce(CAST((v.s * 200 + v.c) // (2 * v.c) AS DECIMAL(18, 0)) / 100, 0) AS DECIMAL(3, 2)) AS avg_rating,
       CAST(coalesce(v.low, 0) AS BIGINT) AS low_rating_reviews
FROM dim_restaurants r
LEFT JOIN (SELECT restaurant_id, count(DISTINCT order_id) AS n, sum(total_amount) AS revenue
           FROM silver_fact_orders GROUP BY restaurant_id) o ON o.restaurant_id = r.restaurant_id
LEFT JOIN (SELECT restaurant_id, count(DISTINCT review_id) AS n, CAST(sum(rating) AS BIGINT) AS s,
                  count(rating) AS c, count_if(rating IN (1, 2)) AS low
           FROM valid_reviews GROUP BY restaurant_id) v ON v.restaurant_id = r.restaurant_id
