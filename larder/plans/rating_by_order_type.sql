-- Review count and mean rating per order type of the reviewed order.
SELECT p.order_type, CAST(count(DISTINCT v.review_id) AS BIGINT) AS reviews,
       CAST(CAST((CAST(sum(v.rating) AS BIGINT) * 200 + count(v.rating)) // (2 * count(v.rating)) AS DECIMAL(18, 0)) / 100
            AS DECIMAL(3, 2)) AS avg_rating
FROM valid_reviews v
JOIN (SELECT DISTINCT order_id, order_type FROM silver_fact_orders) p ON p.order_id = v.order_id
GROUP BY p.order_type
