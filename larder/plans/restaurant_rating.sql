-- Review count and mean rating (half-up, 0 when unreviewed) per dimension restaurant.
SELECT r.restaurant_id, r.name AS restaurant_name, r.city,
       CAST(coalesce(v.n, 0) AS BIGINT) AS total_reviews,
       CAST(coalesce(CAST((v.s * 200 + v.c) // (2 * v.c) AS DECIMAL(18, 0)) / 100, 0) AS DECIMAL(3, 2)) AS avg_rating
FROM dim_restaurants r
LEFT JOIN (SELECT restaurant_id, count(DISTINCT review_id) AS n, CAST(sum(rating) AS BIGINT) AS s,
                  count(rating) AS c
           FROM valid_reviews GROUP BY restaurant_id) v ON v.restaurant_id = r.restaurant_id
