-- Ratings of delivery orders against other orders, per restaurant and month.
WITH matched AS (
  SELECT DISTINCT review_id, rating, o.restaurant_id, CAST(date_trunc('month', order_date) AS DATE) AS month, order_type = 'delivery' AS delivered
  FROM valid_reviews r JOIN silver_fact_orders o USING (order_id) WHERE order_type IN ('delivery', 'dine_in', 'takeaway')
), means AS (
  SELECT restaurant_id, month, count(*) FILTER (delivered) AS delivery_reviews,
         CAST(floor(avg(rating) FILTER (delivered) * 100 + 0.5000001) / 100 AS DECIMAL(12, 2)) AS delivery_rating,
         count(*) FILTER (NOT delivered) AS other_reviews,
         CAST(floor(avg(rating) FILTER (NOT delivered) * 100 + 0.5000001) / 100 AS DECIMAL(12, 2)) AS other_rating
  FROM matched GROUP BY 1, 2
)
SELECT *, CAST(delivery_rating - other_rating AS DECIMAL(13, 2)) AS rating_gap FROM means
